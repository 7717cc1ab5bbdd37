-- The traffic under each stage code.
SELECT
    cd_di,
    coalesce(cd_di IN ('0', '2'), false) AS kept,
    count(*) AS total_voos,
    CAST(sum(coalesce(nr_passag_pagos, 0)) AS BIGINT) AS total_passag_pagos,
    sum(CASE WHEN isnan(kg_carga_paga) THEN 0 ELSE coalesce(kg_carga_paga, 0) END) AS total_kg_carga,
    CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM flight_stages) * 100 AS voos_pct
FROM flight_stages
GROUP BY cd_di
