-- Concentration of the airline market per year and nature.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
carriers AS (
    SELECT nr_ano_referencia, ds_natureza_etapa, sg_empresa_icao, sum(nr_passag_pagos) AS passengers
    FROM clean
    WHERE nr_ano_referencia IS NOT NULL AND ds_natureza_etapa IS NOT NULL AND sg_empresa_icao IS NOT NULL
    GROUP BY ALL
    HAVING sum(nr_passag_pagos) > 0
),
shares AS (
    SELECT
        *,
        passengers / sum(passengers) OVER (PARTITION BY nr_ano_referencia, ds_natureza_etapa) * 100 AS share,
        row_number() OVER (PARTITION BY nr_ano_referencia, ds_natureza_etapa ORDER BY passengers DESC) AS place
    FROM carriers
)
SELECT
    nr_ano_referencia,
    ds_natureza_etapa,
    count(*) AS airlines,
    CAST(sum(passengers) AS BIGINT) AS total_passag_pagos,
    sum(share * share) AS hhi,
    sum(share) FILTER (WHERE place <= 3) AS top3_pct
FROM shares
GROUP BY ALL
