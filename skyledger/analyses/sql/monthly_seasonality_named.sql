-- Passengers per known month over all years, with its name.
WITH clean AS (
    SELECT * REPLACE (coalesce(nr_passag_pagos, 0) AS nr_passag_pagos)
    FROM flight_stages
    WHERE cd_di IN ('0', '2')
)
SELECT
    nr_mes_referencia,
    CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passag_pagos,
    CASE
        WHEN nr_mes_referencia BETWEEN 1 AND 12
        THEN ['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'][nr_mes_referencia]
        ELSE CAST(nr_mes_referencia AS VARCHAR)
    END AS mes_nome
FROM clean
WHERE nr_mes_referencia IS NOT NULL
GROUP BY nr_mes_referencia
ORDER BY nr_mes_referencia
