-- The seven largest airlines and all others, with their shares.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
airlines_flown AS (
    SELECT sg_empresa_icao, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos FROM clean GROUP BY ALL
),
ranked AS (
    SELECT CAST(row_number() OVER (
        ORDER BY total_passag_pagos DESC, sg_empresa_icao NULLS LAST
    ) AS INTEGER) AS posicao, *
    FROM airlines_flown
),
slices AS (
    SELECT * FROM ranked WHERE posicao <= 7
    UNION ALL
    SELECT 8, 'Outras', CAST(coalesce(sum(total_passag_pagos), 0) AS BIGINT) FROM ranked WHERE posicao > 7
)
SELECT
    *,
    round(CAST(total_passag_pagos AS DOUBLE) * 1000 / nullif(sum(total_passag_pagos) OVER (), 0)) / 10
        AS market_share_pct
FROM slices
ORDER BY posicao
