-- Totals by year, airline and nature with every subtotal.
WITH clean AS (
    SELECT * REPLACE (
        coalesce(nr_passag_pagos, 0) AS nr_passag_pagos,
        CASE WHEN isnan(kg_carga_paga) THEN 0 ELSE coalesce(kg_carga_paga, 0) END AS kg_carga_paga
    )
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
)
SELECT
    CAST(grouping(nr_ano_referencia, sg_empresa_icao, ds_natureza_etapa) AS INTEGER) AS summed_over,
    nr_ano_referencia, sg_empresa_icao, ds_natureza_etapa,
    count(*) AS total_voos,
    CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos,
    sum(kg_carga_paga) AS total_kg_carga
FROM clean
GROUP BY CUBE (nr_ano_referencia, sg_empresa_icao, ds_natureza_etapa)
HAVING count(*) > 0
