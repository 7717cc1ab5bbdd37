-- The ten airlines with the most paid cargo.
WITH clean AS (
    SELECT * REPLACE (
        coalesce(nr_passag_pagos, 0) AS nr_passag_pagos,
        CASE WHEN isnan(kg_carga_paga) THEN 0 ELSE coalesce(kg_carga_paga, 0) END AS kg_carga_paga
    )
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
carried AS (SELECT sg_empresa_icao, sum(kg_carga_paga) AS total_kg_carga FROM clean GROUP BY ALL)
SELECT
    CAST(row_number() OVER (
        ORDER BY total_kg_carga DESC, sg_empresa_icao NULLS LAST
    ) AS INTEGER) AS posicao,
    *
FROM carried
ORDER BY posicao
LIMIT 10
