-- The summary of the clean table as eight metrics.
WITH clean AS (
    SELECT * REPLACE (
        coalesce(nr_passag_pagos, 0) AS nr_passag_pagos,
        CASE WHEN isnan(kg_carga_paga) THEN 0 ELSE coalesce(kg_carga_paga, 0) END AS kg_carga_paga
    )
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
summary AS (
    SELECT
        count(*) AS total_registros,
        count(DISTINCT sg_empresa_icao) AS companhias_unicas,
        count(DISTINCT sg_icao_origem) AS aeroportos_origem,
        count(DISTINCT sg_icao_destino) AS aeroportos_destino,
        CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos,
        sum(kg_carga_paga) AS total_kg_carga,
        min(nr_ano_referencia) AS ano_inicio,
        max(nr_ano_referencia) AS ano_fim
    FROM clean
)
SELECT 'total_registros' AS metrica, CAST(total_registros AS DOUBLE) AS valor FROM summary
UNION ALL SELECT 'companhias_unicas', companhias_unicas FROM summary
UNION ALL SELECT 'aeroportos_origem', aeroportos_origem FROM summary
UNION ALL SELECT 'aeroportos_destino', aeroportos_destino FROM summary
UNION ALL SELECT 'total_passag_pagos', total_passag_pagos FROM summary
UNION ALL SELECT 'total_kg_carga', total_kg_carga FROM summary
UNION ALL SELECT 'ano_inicio', ano_inicio FROM summary
UNION ALL SELECT 'ano_fim', ano_fim FROM summary
