-- Each year's ten busiest routes and their place the year before.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
yearly AS (
    SELECT
        nr_ano_referencia, sg_icao_origem, sg_icao_destino,
        CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos
    FROM clean
    WHERE nr_ano_referencia IS NOT NULL AND sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY nr_ano_referencia ORDER BY total_passag_pagos DESC, sg_icao_origem, sg_icao_destino
    ) AS INTEGER) AS posicao
    FROM yearly
)
SELECT
    now.nr_ano_referencia, now.posicao, now.sg_icao_origem, now.sg_icao_destino, now.total_passag_pagos,
    earlier.posicao AS previous_posicao
FROM ranked AS now
LEFT JOIN ranked AS earlier
    ON earlier.nr_ano_referencia = CAST(now.nr_ano_referencia AS BIGINT) - 1
    AND earlier.sg_icao_origem = now.sg_icao_origem
    AND earlier.sg_icao_destino = now.sg_icao_destino
WHERE now.posicao <= 10
