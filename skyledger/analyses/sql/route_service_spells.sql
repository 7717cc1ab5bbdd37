-- Each airline's unbroken runs of monthly service on each route.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
numbered AS (
    SELECT
        *,
        nr_ano_referencia * 100 + nr_mes_referencia AS year_month,
        nr_ano_referencia * 12 + nr_mes_referencia - dense_rank() OVER (
            PARTITION BY sg_empresa_icao, sg_icao_origem, sg_icao_destino
            ORDER BY nr_ano_referencia, nr_mes_referencia
        ) AS spell
    FROM clean
    WHERE nr_ano_referencia BETWEEN 2000 AND 2025 AND nr_mes_referencia BETWEEN 1 AND 12
        AND sg_empresa_icao IS NOT NULL AND sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL
)
SELECT
    sg_empresa_icao, sg_icao_origem, sg_icao_destino,
    min(year_month) AS first_month,
    max(year_month) AS last_month,
    CAST(count(DISTINCT year_month) AS INTEGER) AS months,
    count(*) AS total_voos,
    CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos
FROM numbered
GROUP BY sg_empresa_icao, sg_icao_origem, sg_icao_destino, spell
