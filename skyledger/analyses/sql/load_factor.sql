-- Passenger-kilometres against seat-kilometres per airline and year.
SELECT
    sg_empresa_icao,
    nr_ano_referencia,
    count(*) AS total_voos,
    CAST(sum(nr_passag_pagos * km_distancia) AS BIGINT) AS passenger_km,
    CAST(sum(CAST(nr_assentos AS BIGINT) * km_distancia) AS BIGINT) AS seat_km,
    passenger_km / seat_km * 100 AS load_factor_pct
FROM flight_stages
WHERE cd_di IN ('0', '2') AND nr_assentos > 0 AND km_distancia > 0 AND nr_passag_pagos IS NOT NULL
GROUP BY sg_empresa_icao, nr_ano_referencia
