-- Mean passengers per nature and calendar month against the average month.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
means AS (
    SELECT
        ds_natureza_etapa,
        nr_mes_referencia,
        CAST(count(DISTINCT nr_ano_referencia) AS INTEGER) AS years,
        sum(nr_passag_pagos) / count(DISTINCT nr_ano_referencia) AS mean_passengers
    FROM clean
    WHERE nr_ano_referencia BETWEEN 2000 AND 2025 AND nr_mes_referencia BETWEEN 1 AND 12
        AND ds_natureza_etapa IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN avg(mean_passengers) OVER nature > 0 THEN mean_passengers / avg(mean_passengers) OVER nature END
        AS seasonal_index
FROM means
WINDOW nature AS (PARTITION BY ds_natureza_etapa)
