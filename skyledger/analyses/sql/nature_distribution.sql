-- Passengers and flights per filed nature.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
)
SELECT ds_natureza_etapa, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos, count(*) AS total_voos
FROM clean
GROUP BY ALL
ORDER BY total_passag_pagos DESC, ds_natureza_etapa NULLS LAST
