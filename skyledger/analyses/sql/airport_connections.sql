-- The onward flights that each airline's landings feed, found by listing every pair.
WITH legs AS MATERIALIZED (
    SELECT row_number() OVER () AS leg, *
    FROM flight_stages
    WHERE cd_di IN ('0', '2') AND dh_chegada > dh_partida
        AND sg_empresa_icao IS NOT NULL AND sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL
),
fed AS (
    SELECT inbound.leg, count(*) AS onward
    FROM legs AS inbound
    JOIN legs AS outbound
        ON outbound.sg_empresa_icao = inbound.sg_empresa_icao
        AND outbound.sg_icao_origem = inbound.sg_icao_destino
    WHERE outbound.sg_icao_destino <> inbound.sg_icao_origem
        AND outbound.dh_partida >= inbound.dh_chegada + INTERVAL 45 MINUTE
        AND outbound.dh_partida <= inbound.dh_chegada + INTERVAL 240 MINUTE
    GROUP BY inbound.leg
)
SELECT
    sg_empresa_icao,
    sg_icao_destino AS aeroporto,
    count(*) AS arrivals,
    CAST(coalesce(sum(onward), 0) AS BIGINT) AS connections,
    count(onward) AS connected_arrivals
FROM legs
LEFT JOIN fed USING (leg)
GROUP BY ALL
