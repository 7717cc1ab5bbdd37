-- The days from departure to filing per airline and year.
WITH delays AS (
    SELECT
        sg_empresa_icao,
        CAST(year(dh_partida) AS INTEGER) AS departure_year,
        CAST(CAST(dh_registro AS DATE) - CAST(dh_partida AS DATE) AS DOUBLE) AS days,
        dh_registro > dh_partida + INTERVAL 720 HOUR AS is_late
    FROM flight_stages
    WHERE dh_partida IS NOT NULL AND dh_registro IS NOT NULL
)
SELECT
    sg_empresa_icao,
    departure_year,
    count(*) AS filings,
    avg(days) AS mean_days,
    median(days) AS median_days,
    count(*) FILTER (WHERE is_late) AS late_filings,
    late_filings / filings * 100 AS late_pct
FROM delays
GROUP BY sg_empresa_icao, departure_year
