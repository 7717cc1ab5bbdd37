-- The ten busiest airports.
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
movements AS (SELECT aeroporto, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos FROM ends GROUP BY ALL)
SELECT
    CAST(row_number() OVER (
        ORDER BY total_passag_pagos DESC, aeroporto NULLS LAST
    ) AS INTEGER) AS posicao,
    *
FROM movements
ORDER BY posicao
LIMIT 10
