-- The rows that the latest reissue of each month keeps, removes and adds.
WITH latest AS (
    SELECT *
    FROM reissued_stages
    WHERE nr_ano_referencia IS NOT NULL AND nr_mes_referencia IS NOT NULL AND nr_versao IS NOT NULL
    QUALIFY nr_versao = max(nr_versao) OVER (PARTITION BY nr_ano_referencia, nr_mes_referencia)
),
versions AS (SELECT DISTINCT nr_ano_referencia, nr_mes_referencia, nr_versao FROM latest),
old_rows AS (
    SELECT
        id_etapa, sg_empresa_icao, cd_di, sg_icao_origem, sg_icao_destino, nr_passag_pagos, kg_carga_paga,
        nr_ano_referencia, nr_mes_referencia, ds_natureza_etapa, nr_versao
    FROM flight_stages
    JOIN versions USING (nr_ano_referencia, nr_mes_referencia)
),
new_rows AS (
    SELECT
        id_etapa, sg_empresa_icao, cd_di, sg_icao_origem, sg_icao_destino, nr_passag_pagos, kg_carga_paga,
        nr_ano_referencia, nr_mes_referencia, ds_natureza_etapa, nr_versao
    FROM latest
),
changes AS (
    SELECT *, 0 AS change FROM (SELECT * FROM old_rows INTERSECT ALL SELECT * FROM new_rows)
    UNION ALL SELECT *, -1 FROM (SELECT * FROM old_rows EXCEPT ALL SELECT * FROM new_rows)
    UNION ALL SELECT *, 1 FROM (SELECT * FROM new_rows EXCEPT ALL SELECT * FROM old_rows)
)
SELECT
    nr_ano_referencia, nr_mes_referencia, nr_versao,
    count(*) FILTER (WHERE change = 0) AS unchanged,
    count(*) FILTER (WHERE change = -1) AS removed,
    count(*) FILTER (WHERE change = 1) AS added,
    CAST(sum(change * coalesce(nr_passag_pagos, 0)) AS BIGINT) AS passenger_change
FROM changes
GROUP BY ALL
