-- Passengers per month over all years.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
)
SELECT nr_mes_referencia, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos
FROM clean
GROUP BY ALL
ORDER BY nr_mes_referencia NULLS FIRST
