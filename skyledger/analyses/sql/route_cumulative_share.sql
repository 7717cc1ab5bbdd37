-- All routes ranked, with their running share of passengers.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
routes AS (
    SELECT sg_icao_origem, sg_icao_destino, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos
    FROM clean
    GROUP BY ALL
)
SELECT
    row_number() OVER busiest AS posicao,
    *,
    sum(total_passag_pagos) OVER busiest / sum(total_passag_pagos) OVER () * 100 AS cumulative_pct
FROM routes
WHERE sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL AND total_passag_pagos > 0
WINDOW busiest AS (ORDER BY total_passag_pagos DESC, sg_icao_origem, sg_icao_destino)
