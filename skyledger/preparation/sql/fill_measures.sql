-- All stages, with missing measures as 0.
SELECT * REPLACE (
    coalesce(nr_passag_pagos, 0) AS nr_passag_pagos,
    CASE WHEN isnan(kg_carga_paga) THEN 0 ELSE coalesce(kg_carga_paga, 0) END AS kg_carga_paga
)
FROM flight_stages
