-- Months over five median deviations from an airport's median for that calendar month.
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
monthly AS (
    SELECT aeroporto, nr_ano_referencia * 12 + nr_mes_referencia - 1 AS month, sum(nr_passag_pagos) AS passengers
    FROM ends
    WHERE aeroporto IS NOT NULL AND nr_ano_referencia BETWEEN 2000 AND 2025 AND nr_mes_referencia BETWEEN 1 AND 12
    GROUP BY ALL
),
calendar AS (
    SELECT aeroporto, unnest(range(min(month) // 12 * 12, max(month) // 12 * 12 + 12)) AS month
    FROM monthly
    GROUP BY aeroporto
),
series AS (
    SELECT
        aeroporto,
        CAST(month // 12 AS INTEGER) AS nr_ano_referencia,
        CAST(month % 12 + 1 AS INTEGER) AS nr_mes_referencia,
        CAST(coalesce(passengers, 0) AS BIGINT) AS total_passag_pagos
    FROM calendar
    LEFT JOIN monthly USING (aeroporto, month)
),
centres AS (
    SELECT aeroporto, nr_mes_referencia, median(CAST(total_passag_pagos AS DOUBLE)) AS median_passengers
    FROM series
    GROUP BY ALL
),
spreads AS (
    SELECT
        aeroporto, nr_mes_referencia, median_passengers,
        median(abs(total_passag_pagos - median_passengers)) AS median_deviation
    FROM series
    JOIN centres USING (aeroporto, nr_mes_referencia)
    GROUP BY ALL
)
SELECT series.*, median_passengers, median_deviation
FROM series
JOIN spreads USING (aeroporto, nr_mes_referencia)
WHERE median_deviation > 0 AND abs(total_passag_pagos - median_passengers) > 5 * median_deviation
