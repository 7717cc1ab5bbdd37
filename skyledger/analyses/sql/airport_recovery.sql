-- Each airport's fall in 2020 and its first year back at the 2019 level.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
ends AS (
    SELECT sg_icao_origem AS aeroporto, * FROM clean
    UNION ALL
    SELECT sg_icao_destino, * FROM clean
),
yearly AS (
    SELECT aeroporto, nr_ano_referencia AS year, CAST(sum(nr_passag_pagos) AS BIGINT) AS passengers
    FROM ends
    WHERE aeroporto IS NOT NULL
    GROUP BY ALL
)
SELECT
    base.aeroporto,
    base.passengers AS passengers_2019,
    coalesce(fall.passengers, 0) AS passengers_2020,
    (coalesce(fall.passengers, 0) - base.passengers) / base.passengers * 100 AS change_pct,
    (
        SELECT min(later.year) FROM yearly AS later
        WHERE later.aeroporto = base.aeroporto AND later.year BETWEEN 2021 AND 2024
            AND later.passengers >= base.passengers
    ) AS recovery_year
FROM yearly AS base
LEFT JOIN yearly AS fall ON fall.aeroporto = base.aeroporto AND fall.year = 2020
WHERE base.year = 2019 AND base.passengers > 0
