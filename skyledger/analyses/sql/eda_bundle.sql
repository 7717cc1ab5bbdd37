-- The seven exploratory analyses, stacked.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
keyed (analysis, key_1, key_2, number, passengers) AS (
    SELECT 'passengers_by_airline', sg_empresa_icao, NULL, 0, nr_passag_pagos FROM clean
    UNION ALL SELECT 'market_share', sg_empresa_icao, NULL, 0, nr_passag_pagos FROM clean
    UNION ALL SELECT 'top_routes', sg_icao_origem, sg_icao_destino, 0, nr_passag_pagos FROM clean
    UNION ALL SELECT 'top_airports', sg_icao_origem, NULL, 0, nr_passag_pagos FROM clean
    UNION ALL SELECT 'top_airports', sg_icao_destino, NULL, 0, nr_passag_pagos FROM clean
    UNION ALL SELECT 'nature_distribution', ds_natureza_etapa, NULL, 0, nr_passag_pagos FROM clean
    UNION ALL
    SELECT 'yearly_traffic', CAST(nr_ano_referencia AS VARCHAR), NULL, nr_ano_referencia, nr_passag_pagos
    FROM clean
    UNION ALL
    SELECT 'monthly_seasonality', CAST(nr_mes_referencia AS VARCHAR), NULL, nr_mes_referencia, nr_passag_pagos
    FROM clean
),
totals AS (
    SELECT analysis, key_1, key_2, number, CAST(sum(passengers) AS BIGINT) AS total, count(*) AS flights
    FROM keyed
    GROUP BY ALL
)
SELECT
    analysis,
    CAST(row_number() OVER (
        PARTITION BY analysis ORDER BY number NULLS FIRST, total DESC, key_1 NULLS LAST, key_2 NULLS LAST
    ) AS INTEGER) AS posicao,
    key_1,
    key_2,
    total AS total_passag_pagos,
    CASE WHEN analysis IN ('yearly_traffic', 'nature_distribution') THEN flights END AS total_voos,
    CASE
        WHEN analysis = 'market_share'
        THEN round(CAST(total AS DOUBLE) * 10000 / nullif(sum(total) OVER (PARTITION BY analysis), 0)) / 100
    END AS market_share_pct
FROM totals
QUALIFY posicao <= 10 OR analysis NOT IN ('top_routes', 'top_airports', 'market_share')
