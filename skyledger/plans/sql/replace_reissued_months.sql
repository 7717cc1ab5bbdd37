-- Monthly totals once the latest reissues have replaced their months.
WITH latest AS (
    SELECT *
    FROM reissued_stages
    WHERE nr_ano_referencia IS NOT NULL AND nr_mes_referencia IS NOT NULL AND nr_versao IS NOT NULL
    QUALIFY nr_versao = max(nr_versao) OVER (PARTITION BY nr_ano_referencia, nr_mes_referencia)
),
versions AS (SELECT DISTINCT nr_ano_referencia, nr_mes_referencia, nr_versao FROM latest),
published AS (
    SELECT nr_ano_referencia, nr_mes_referencia, nr_versao, cd_di, nr_passag_pagos, kg_carga_paga
    FROM flight_stages
    LEFT JOIN versions USING (nr_ano_referencia, nr_mes_referencia)
    WHERE nr_versao IS NULL
    UNION ALL
    SELECT nr_ano_referencia, nr_mes_referencia, nr_versao, cd_di, nr_passag_pagos, kg_carga_paga FROM latest
)
SELECT
    nr_ano_referencia, nr_mes_referencia, nr_versao,
    count(*) AS total_voos,
    CAST(sum(coalesce(nr_passag_pagos, 0)) AS BIGINT) AS total_passag_pagos,
    sum(CASE WHEN isnan(kg_carga_paga) THEN 0 ELSE coalesce(kg_carga_paga, 0) END) AS total_kg_carga
FROM published
WHERE cd_di IN ('0', '2')
GROUP BY ALL
