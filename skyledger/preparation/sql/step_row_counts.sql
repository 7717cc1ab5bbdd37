-- The rows that cleaning reads, keeps, drops and fills.
WITH kept AS (SELECT * FROM flight_stages WHERE cd_di IN ('0', '2'))
SELECT
    (SELECT count(*) FROM flight_stages) AS rows_read,
    (SELECT count(*) FROM kept) AS rows_kept,
    (SELECT count(*) FROM flight_stages WHERE cd_di IS NULL OR cd_di NOT IN ('0', '2')) AS rows_dropped,
    (SELECT count(*) FROM kept WHERE nr_passag_pagos IS NULL) AS passengers_filled,
    (SELECT count(*) FROM kept WHERE kg_carga_paga IS NULL OR isnan(kg_carga_paga)) AS cargo_filled
