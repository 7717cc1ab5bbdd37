-- The airlines on each route in each year, and their leader.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
carriers AS (
    SELECT nr_ano_referencia, sg_icao_origem, sg_icao_destino, sg_empresa_icao, sum(nr_passag_pagos) AS passengers
    FROM clean
    WHERE nr_ano_referencia IS NOT NULL AND sg_empresa_icao IS NOT NULL
        AND sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL
    GROUP BY ALL
)
SELECT
    nr_ano_referencia,
    sg_icao_origem,
    sg_icao_destino,
    count(*) AS airlines,
    CAST(sum(passengers) AS BIGINT) AS total_passag_pagos,
    first(sg_empresa_icao ORDER BY passengers DESC, sg_empresa_icao) AS leader,
    CASE WHEN sum(passengers) > 0 THEN max(passengers) / sum(passengers) * 100 END AS leader_share_pct
FROM carriers
GROUP BY nr_ano_referencia, sg_icao_origem, sg_icao_destino
