-- Traffic between every two airports in both directions.
WITH clean AS (
    SELECT * REPLACE (
        coalesce(nr_passag_pagos, 0) AS nr_passag_pagos,
        CASE WHEN isnan(kg_carga_paga) THEN 0 ELSE coalesce(kg_carga_paga, 0) END AS kg_carga_paga
    )
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
)
SELECT
    least(sg_icao_origem, sg_icao_destino) AS airport_a,
    greatest(sg_icao_origem, sg_icao_destino) AS airport_b,
    count(*) AS total_voos,
    CAST(coalesce(sum(nr_passag_pagos) FILTER (WHERE sg_icao_origem < sg_icao_destino), 0) AS BIGINT) AS passengers_ab,
    CAST(coalesce(sum(nr_passag_pagos) FILTER (WHERE sg_icao_origem > sg_icao_destino), 0) AS BIGINT) AS passengers_ba,
    coalesce(sum(kg_carga_paga) FILTER (WHERE sg_icao_origem < sg_icao_destino), 0) AS cargo_ab,
    coalesce(sum(kg_carga_paga) FILTER (WHERE sg_icao_origem > sg_icao_destino), 0) AS cargo_ba
FROM clean
WHERE sg_icao_origem <> sg_icao_destino
GROUP BY 1, 2
