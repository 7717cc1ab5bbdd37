-- Passengers by the airline at which each chain of takeovers ends.
WITH RECURSIVE clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
totals AS (
    SELECT sg_empresa_icao, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos FROM clean GROUP BY ALL
),
owners (airline, code) AS (
    SELECT sg_empresa_icao, sg_empresa_icao FROM airlines
    UNION
    SELECT airline, sg_sucessora FROM owners JOIN airlines ON sg_empresa_icao = code WHERE sg_sucessora IS NOT NULL
),
on_cycle AS (
    SELECT code FROM owners JOIN airlines ON sg_sucessora = airline AND sg_empresa_icao = code
),
chain_ends AS (
    SELECT airline, min(code) AS code
    FROM owners
    WHERE code IN (SELECT code FROM on_cycle)
        OR code NOT IN (SELECT sg_empresa_icao FROM airlines WHERE sg_sucessora IS NOT NULL)
    GROUP BY airline
),
grouped AS (
    SELECT totals.*, coalesce(code, sg_empresa_icao) AS airline_group
    FROM totals
    LEFT JOIN chain_ends ON airline = sg_empresa_icao
    WHERE sg_empresa_icao IS NOT NULL
)
SELECT
    *,
    CAST(sum(total_passag_pagos) OVER (PARTITION BY airline_group) AS BIGINT) AS group_passengers,
    sum(total_passag_pagos) OVER (PARTITION BY airline_group)
        / nullif((SELECT sum(total_passag_pagos) FROM totals), 0) * 100 AS group_share_pct
FROM grouped
