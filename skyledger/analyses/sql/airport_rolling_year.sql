-- Each airport's gap-free monthly series and trailing twelve months.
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
calendar AS (SELECT aeroporto, unnest(range(min(month), max(month) + 1)) AS month FROM monthly GROUP BY aeroporto),
series AS (
    SELECT
        aeroporto,
        CAST(month // 12 AS INTEGER) AS nr_ano_referencia,
        CAST(month % 12 + 1 AS INTEGER) AS nr_mes_referencia,
        CAST(coalesce(passengers, 0) AS BIGINT) AS total_passag_pagos
    FROM calendar
    LEFT JOIN monthly USING (aeroporto, month)
)
SELECT
    *,
    CAST(sum(total_passag_pagos) OVER (
        PARTITION BY aeroporto ORDER BY nr_ano_referencia * 12 + nr_mes_referencia
        RANGE BETWEEN 11 PRECEDING AND CURRENT ROW
    ) AS BIGINT) AS trailing_12_months
FROM series
