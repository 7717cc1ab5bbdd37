-- The clean table in one row.
WITH clean AS (
    SELECT * REPLACE (
        coalesce(nr_passag_pagos, 0) AS nr_passag_pagos,
        CASE WHEN isnan(kg_carga_paga) THEN 0 ELSE coalesce(kg_carga_paga, 0) END AS kg_carga_paga
    )
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
)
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
