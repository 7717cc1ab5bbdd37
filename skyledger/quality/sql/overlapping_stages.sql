-- The stages whose aircraft leaves again before it has landed.
WITH legs AS (
    SELECT DISTINCT ds_matricula, sg_icao_origem, sg_icao_destino, dh_partida, dh_chegada
    FROM flight_stages
    WHERE ds_matricula IS NOT NULL AND sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL
        AND dh_chegada > dh_partida
)
SELECT
    *,
    lead(sg_icao_origem) OVER rotation AS next_origin,
    lead(dh_partida) OVER rotation AS next_departure,
    CAST(epoch_us(least(dh_chegada, lead(dh_chegada) OVER rotation)) - epoch_us(next_departure) AS DOUBLE)
        / 60000000 AS overlap_minutes
FROM legs
WINDOW rotation AS (PARTITION BY ds_matricula ORDER BY dh_partida, dh_chegada, sg_icao_origem, sg_icao_destino)
QUALIFY next_departure < dh_chegada
