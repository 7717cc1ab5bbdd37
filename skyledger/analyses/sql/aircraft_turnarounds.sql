-- Ground times between consecutive stages per airport and year.
WITH legs AS (
    SELECT DISTINCT ds_matricula, sg_icao_origem, sg_icao_destino, dh_partida, dh_chegada
    FROM flight_stages
    WHERE ds_matricula IS NOT NULL AND sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL
        AND dh_chegada > dh_partida
),
stops AS (
    SELECT
        sg_icao_destino AS aeroporto,
        CAST(year(dh_chegada) AS INTEGER) AS landing_year,
        lead(sg_icao_origem) OVER rotation AS leaves_from,
        CAST(epoch_us(lead(dh_partida) OVER rotation) - epoch_us(dh_chegada) AS DOUBLE) / 60000000 AS minutes
    FROM legs
    WINDOW rotation AS (PARTITION BY ds_matricula ORDER BY dh_partida, dh_chegada, sg_icao_origem, sg_icao_destino)
)
SELECT aeroporto, landing_year, count(*) AS turnarounds, avg(minutes) AS mean_minutes, median(minutes) AS median_minutes
FROM stops
WHERE leaves_from = aeroporto AND minutes BETWEEN 0 AND 360
GROUP BY ALL
