-- The airport pairs that two airlines share in a year.
WITH flown AS (
    SELECT DISTINCT
        nr_ano_referencia,
        sg_empresa_icao AS airline,
        least(sg_icao_origem, sg_icao_destino) AS low,
        greatest(sg_icao_origem, sg_icao_destino) AS high
    FROM flight_stages
    WHERE cd_di IN ('0', '2') AND sg_icao_origem <> sg_icao_destino
        AND nr_ano_referencia IS NOT NULL AND sg_empresa_icao IS NOT NULL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY nr_ano_referencia, airline) AS routes FROM flown)
SELECT
    a.nr_ano_referencia,
    a.airline AS airline_a,
    b.airline AS airline_b,
    a.routes AS routes_a,
    b.routes AS routes_b,
    count(*) AS shared_routes,
    count(*) / (a.routes + b.routes - count(*)) AS overlap
FROM sized AS a
JOIN sized AS b
    ON a.nr_ano_referencia = b.nr_ano_referencia AND a.low = b.low AND a.high = b.high AND a.airline < b.airline
GROUP BY a.nr_ano_referencia, a.airline, b.airline, a.routes, b.routes
