-- The ten busiest directed routes.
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
    CAST(row_number() OVER (
        ORDER BY total_passag_pagos DESC, sg_icao_origem NULLS LAST, sg_icao_destino NULLS LAST
    ) AS INTEGER) AS posicao,
    *
FROM routes
ORDER BY posicao
LIMIT 10
