-- Each month of 2018 to 2024 against the same month of 2019.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
calendar AS (
    SELECT CAST(2018 + n // 12 AS INTEGER) AS nr_ano_referencia, CAST(1 + n % 12 AS INTEGER) AS nr_mes_referencia
    FROM range(84) AS numbers (n)
),
monthly AS (
    SELECT
        nr_ano_referencia, nr_mes_referencia,
        CAST(coalesce(sum(nr_passag_pagos), 0) AS BIGINT) AS total_passag_pagos
    FROM calendar
    LEFT JOIN clean USING (nr_ano_referencia, nr_mes_referencia)
    GROUP BY ALL
)
SELECT
    now.*,
    base.total_passag_pagos AS passengers_2019,
    CASE WHEN base.total_passag_pagos > 0 THEN now.total_passag_pagos / base.total_passag_pagos * 100 END
        AS pct_of_2019
FROM monthly AS now
JOIN monthly AS base ON base.nr_ano_referencia = 2019 AND base.nr_mes_referencia = now.nr_mes_referencia
