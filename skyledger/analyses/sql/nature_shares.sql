-- The known natures with their share of passengers and of flights.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
natures AS (
    SELECT ds_natureza_etapa, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos, count(*) AS total_voos
    FROM clean
    WHERE ds_natureza_etapa IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    round(CAST(total_passag_pagos AS DOUBLE) * 1000 / nullif(sum(total_passag_pagos) OVER (), 0)) / 10 AS passag_pct,
    round(CAST(total_voos AS DOUBLE) * 1000 / nullif(sum(total_voos) OVER (), 0)) / 10 AS voos_pct
FROM natures
ORDER BY total_passag_pagos DESC, ds_natureza_etapa
