-- All airlines ranked by paying passengers.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
airlines_flown AS (
    SELECT sg_empresa_icao, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos FROM clean GROUP BY ALL
)
SELECT
    CAST(row_number() OVER (
        ORDER BY total_passag_pagos DESC, sg_empresa_icao NULLS LAST
    ) AS INTEGER) AS posicao,
    *
FROM airlines_flown
ORDER BY posicao
