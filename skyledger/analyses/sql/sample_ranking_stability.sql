-- The places of the leading airlines, routes and airports in the full data (-1) and in fifty disjoint samples.
WITH stages AS (
    SELECT *, unnest([-1, 50 * CAST('0x' || substr(md5('42|' || id_etapa), 1, 8) AS BIGINT) // 4294967296]) AS part
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
),
keyed AS (
    SELECT 'airlines' AS ranking, sg_empresa_icao AS key_1, NULL AS key_2, part, nr_passag_pagos FROM stages
    UNION ALL SELECT 'routes', sg_icao_origem, sg_icao_destino, part, nr_passag_pagos FROM stages
    UNION ALL SELECT 'airports', sg_icao_origem, NULL, part, nr_passag_pagos FROM stages
    UNION ALL SELECT 'airports', sg_icao_destino, NULL, part, nr_passag_pagos FROM stages
),
ranked AS (
    SELECT
        ranking, key_1, key_2, part,
        CAST(sum(coalesce(nr_passag_pagos, 0)) AS BIGINT) AS passengers,
        row_number() OVER (PARTITION BY ranking, part ORDER BY passengers DESC, key_1, key_2) AS place
    FROM keyed
    WHERE part IS NOT NULL
    GROUP BY ranking, key_1, key_2, part
)
SELECT
    whole.ranking, whole.key_1, whole.key_2,
    whole.place AS posicao,
    whole.passengers AS total_passag_pagos,
    count(drawn.place) AS samples_present,
    count(*) FILTER (drawn.place <= 10) AS samples_in_top_ten,
    count(*) FILTER (drawn.place = whole.place) AS samples_same_place,
    min(drawn.place) AS best_place,
    max(drawn.place) AS worst_place
FROM (FROM ranked WHERE part = -1) AS whole
LEFT JOIN (FROM ranked WHERE part >= 0) AS drawn
    ON whole.ranking = drawn.ranking
    AND whole.key_1 IS NOT DISTINCT FROM drawn.key_1
    AND whole.key_2 IS NOT DISTINCT FROM drawn.key_2
GROUP BY ALL
HAVING posicao <= 10 OR samples_in_top_ten > 0
