-- Traffic by filed nature and by the countries of both ends.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
)
SELECT
    ds_natureza_etapa,
    CASE
        WHEN origin.nm_pais IS NULL OR destination.nm_pais IS NULL THEN 'unknown'
        WHEN origin.nm_pais = destination.nm_pais THEN 'domestic'
        ELSE 'international'
    END AS derived_nature,
    count(*) AS total_voos,
    CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos
FROM clean
LEFT JOIN airports AS origin ON origin.sg_icao = sg_icao_origem
LEFT JOIN airports AS destination ON destination.sg_icao = sg_icao_destino
GROUP BY ALL
