-- The traffic that exact repeats add per airline and year.
WITH kept AS (SELECT * FROM flight_stages WHERE cd_di IN ('0', '2')),
surplus AS (SELECT * FROM kept EXCEPT ALL SELECT DISTINCT * FROM kept),
both_kinds AS (SELECT *, false AS is_surplus FROM kept UNION ALL SELECT *, true FROM surplus)
SELECT
    sg_empresa_icao,
    nr_ano_referencia,
    count(*) FILTER (WHERE NOT is_surplus) AS total_voos,
    CAST(coalesce(sum(nr_passag_pagos) FILTER (WHERE NOT is_surplus), 0) AS BIGINT) AS total_passag_pagos,
    count(*) FILTER (WHERE is_surplus) AS surplus_rows,
    CAST(coalesce(sum(nr_passag_pagos) FILTER (WHERE is_surplus), 0) AS BIGINT) AS surplus_passengers
FROM both_kinds
GROUP BY sg_empresa_icao, nr_ano_referencia
HAVING bool_or(is_surplus)
