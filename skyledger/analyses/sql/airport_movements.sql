-- Departing plus arriving passengers per airport.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
ends AS (
    SELECT sg_icao_origem AS aeroporto, * FROM clean
    UNION ALL
    SELECT sg_icao_destino, * FROM clean
)
SELECT aeroporto, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos FROM ends GROUP BY ALL
