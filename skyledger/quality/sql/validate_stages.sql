-- The rows and passengers that fail each plausibility rule.
WITH checked AS (
    SELECT
        nr_passag_pagos,
        sg_empresa_icao IS NULL OR sg_icao_origem IS NULL OR sg_icao_destino IS NULL AS missing_code,
        nr_ano_referencia IS NULL OR nr_ano_referencia NOT BETWEEN 2000 AND 2025 AS bad_year,
        nr_mes_referencia IS NULL OR nr_mes_referencia NOT BETWEEN 1 AND 12 AS bad_month,
        nr_passag_pagos < 0 OR kg_carga_paga < 0 AS negative_measure,
        nr_passag_pagos > nr_assentos AS over_capacity,
        dh_chegada <= dh_partida AS bad_times
    FROM flight_stages
),
failures (rule, failed_rows, passengers) AS (
    SELECT 'missing_code', count(*), sum(nr_passag_pagos) FROM checked WHERE missing_code
    UNION ALL SELECT 'bad_year', count(*), sum(nr_passag_pagos) FROM checked WHERE bad_year
    UNION ALL SELECT 'bad_month', count(*), sum(nr_passag_pagos) FROM checked WHERE bad_month
    UNION ALL SELECT 'negative_measure', count(*), sum(nr_passag_pagos) FROM checked WHERE negative_measure
    UNION ALL SELECT 'over_capacity', count(*), sum(nr_passag_pagos) FROM checked WHERE over_capacity
    UNION ALL SELECT 'bad_times', count(*), sum(nr_passag_pagos) FROM checked WHERE bad_times
    UNION ALL SELECT 'any', count(*), sum(nr_passag_pagos) FROM checked
    WHERE missing_code OR bad_year OR bad_month OR negative_measure OR over_capacity OR bad_times
)
SELECT rule, failed_rows, CAST(coalesce(passengers, 0) AS BIGINT) AS failed_passengers FROM failures
