-- Each airline's yearly change in passengers, split into four effects.
WITH routes AS (
    SELECT
        sg_empresa_icao, [sg_icao_origem, sg_icao_destino] AS route, nr_ano_referencia AS year,
        count(*) AS flights, sum(coalesce(nr_passag_pagos, 0)) AS passengers
    FROM flight_stages
    WHERE cd_di IN ('0', '2') AND nr_ano_referencia BETWEEN 2000 AND 2025
    GROUP BY ALL
),
paired AS (
    SELECT
        coalesce(now.sg_empresa_icao, before.sg_empresa_icao) AS sg_empresa_icao,
        coalesce(now.year, before.year + 1) AS nr_ano_referencia,
        before.passengers AS p0,
        now.passengers AS p1,
        now.flights * p0 // before.flights - CAST(now.flights * p0 % before.flights < 0 AS INTEGER) AS expected
    FROM routes AS now
    FULL JOIN routes AS before
        ON now.year = before.year + 1
        AND now.sg_empresa_icao IS NOT DISTINCT FROM before.sg_empresa_icao
        AND now.route IS NOT DISTINCT FROM before.route
)
SELECT
    sg_empresa_icao,
    nr_ano_referencia,
    CAST(coalesce(sum(p0), 0) AS BIGINT) AS previous_passengers,
    CAST(coalesce(sum(p1), 0) AS BIGINT) AS total_passag_pagos,
    CAST(coalesce(sum(p1) FILTER (p0 IS NULL), 0) AS BIGINT) AS new_routes_effect,
    CAST(coalesce(sum(-p0) FILTER (p1 IS NULL), 0) AS BIGINT) AS dropped_routes_effect,
    CAST(coalesce(sum(expected - p0), 0) AS BIGINT) AS flights_effect,
    CAST(coalesce(sum(p1 - expected), 0) AS BIGINT) AS per_flight_effect
FROM paired
WHERE nr_ano_referencia BETWEEN 2001 AND 2025
GROUP BY ALL
