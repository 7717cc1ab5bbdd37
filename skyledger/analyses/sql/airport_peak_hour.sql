-- Each airport's busiest sixty minutes of every year.
WITH movements AS (
    SELECT sg_icao_origem AS aeroporto, dh_partida AS moment, nr_passag_pagos, cd_di FROM flight_stages
    UNION ALL
    SELECT sg_icao_destino, dh_chegada, nr_passag_pagos, cd_di FROM flight_stages
),
stretches AS (
    SELECT aeroporto, moment, count(*) OVER stretch AS busy, sum(coalesce(nr_passag_pagos, 0)) OVER stretch AS crowd
    FROM movements
    WHERE cd_di IN ('0', '2') AND aeroporto IS NOT NULL AND moment IS NOT NULL
    WINDOW stretch AS (PARTITION BY aeroporto ORDER BY epoch_us(moment) RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING)
)
SELECT
    aeroporto,
    CAST(year(moment) AS INTEGER) AS movement_year,
    count(*) AS movements,
    max(busy) AS peak_movements,
    first(moment ORDER BY busy DESC, moment) AS peak_start,
    CAST(max(crowd) AS BIGINT) AS peak_passengers
FROM stretches
GROUP BY ALL
