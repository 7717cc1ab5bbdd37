-- Each airline's passengers, rank, share and growth per year.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
yearly AS (
    SELECT nr_ano_referencia, sg_empresa_icao, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos
    FROM clean
    WHERE nr_ano_referencia IS NOT NULL
    GROUP BY ALL
)
SELECT
    now.*,
    CAST(rank() OVER (PARTITION BY now.nr_ano_referencia ORDER BY now.total_passag_pagos DESC) AS INTEGER) AS posicao,
    now.total_passag_pagos / nullif(sum(now.total_passag_pagos) OVER (PARTITION BY now.nr_ano_referencia), 0) * 100
        AS market_share_pct,
    earlier.total_passag_pagos AS previous_passengers,
    CASE
        WHEN earlier.total_passag_pagos > 0
        THEN (now.total_passag_pagos - earlier.total_passag_pagos) / earlier.total_passag_pagos * 100
    END AS growth_pct
FROM yearly AS now
LEFT JOIN yearly AS earlier
    ON earlier.sg_empresa_icao IS NOT DISTINCT FROM now.sg_empresa_icao
    AND earlier.nr_ano_referencia = CAST(now.nr_ano_referencia AS BIGINT) - 1
