-- Yearly traffic between home regions and foreign countries.
WITH clean AS (
    SELECT * REPLACE (
        coalesce(nr_passag_pagos, 0) AS nr_passag_pagos,
        CASE WHEN isnan(kg_carga_paga) THEN 0 ELSE coalesce(kg_carga_paga, 0) END AS kg_carga_paga
    )
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
)
SELECT
    nr_ano_referencia,
    coalesce(origin.nm_regiao, origin.nm_pais) AS origin_area,
    coalesce(destination.nm_regiao, destination.nm_pais) AS destination_area,
    count(*) AS total_voos,
    CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos,
    sum(kg_carga_paga) AS total_kg_carga
FROM clean
LEFT JOIN airports AS origin ON origin.sg_icao = sg_icao_origem
LEFT JOIN airports AS destination ON destination.sg_icao = sg_icao_destino
GROUP BY ALL
