-- Passengers per month from 2018 to 2024.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
)
SELECT nr_ano_referencia, nr_mes_referencia, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos
FROM clean
WHERE nr_ano_referencia BETWEEN 2018 AND 2024 AND nr_mes_referencia IS NOT NULL
GROUP BY ALL
ORDER BY nr_ano_referencia, nr_mes_referencia
