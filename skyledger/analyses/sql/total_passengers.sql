-- All paying passengers.
SELECT CAST(coalesce(sum(nr_passag_pagos), 0) AS BIGINT) AS total_passag_pagos
FROM flight_stages
WHERE cd_di IN ('0', '2')
