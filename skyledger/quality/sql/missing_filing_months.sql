-- The stretches of months that an airline skipped.
WITH filed AS (
    SELECT DISTINCT sg_empresa_icao, make_date(nr_ano_referencia, nr_mes_referencia, 1) AS month
    FROM flight_stages
    WHERE sg_empresa_icao IS NOT NULL
        AND nr_ano_referencia BETWEEN 2000 AND 2025 AND nr_mes_referencia BETWEEN 1 AND 12
),
steps AS (SELECT *, lead(month) OVER (PARTITION BY sg_empresa_icao ORDER BY month) AS following FROM filed)
SELECT
    sg_empresa_icao,
    CAST(strftime(month + INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS first_month,
    CAST(strftime(following - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS last_month,
    CAST(date_diff('month', month, following) - 1 AS INTEGER) AS months
FROM steps
WHERE date_diff('month', month, following) > 1
