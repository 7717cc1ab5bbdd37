-- The flights, days and hours of each aircraft per year.
WITH legs AS (
    SELECT DISTINCT ds_matricula, sg_icao_origem, sg_icao_destino, dh_partida, dh_chegada
    FROM flight_stages
    WHERE ds_matricula IS NOT NULL AND sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL
        AND dh_chegada > dh_partida
)
SELECT
    ds_matricula,
    CAST(year(dh_partida) AS INTEGER) AS departure_year,
    count(*) AS total_voos,
    count(DISTINCT CAST(dh_partida AS DATE)) AS days_flown,
    CAST(sum(epoch_us(dh_chegada) - epoch_us(dh_partida)) AS DOUBLE) / 3600000000 AS block_hours,
    block_hours / days_flown AS hours_per_day_flown
FROM legs
GROUP BY ds_matricula, departure_year
