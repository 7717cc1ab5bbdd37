-- Clean totals as filed, with reissued months, with revisions, and without repeats.
WITH filed AS (
    SELECT
        id_etapa, sg_empresa_icao, cd_di, sg_icao_origem, sg_icao_destino, nr_passag_pagos, kg_carga_paga,
        nr_ano_referencia, nr_mes_referencia, ds_natureza_etapa
    FROM flight_stages
),
latest AS (
    SELECT * EXCLUDE (nr_versao)
    FROM reissued_stages
    WHERE nr_ano_referencia IS NOT NULL AND nr_mes_referencia IS NOT NULL
    QUALIFY nr_versao = max(nr_versao) OVER (PARTITION BY nr_ano_referencia, nr_mes_referencia)
),
reissued AS (
    FROM filed ANTI JOIN latest USING (nr_ano_referencia, nr_mes_referencia)
    UNION ALL BY NAME
    FROM latest
),
winners AS (
    SELECT * EXCLUDE (id_revisao, dh_revisao)
    FROM stage_revisions
    WHERE id_etapa IS NOT NULL AND tp_operacao IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY id_etapa ORDER BY dh_revisao DESC NULLS LAST, id_revisao DESC) = 1
),
revised AS (
    FROM reissued ANTI JOIN winners USING (id_etapa)
    UNION ALL BY NAME
    SELECT * EXCLUDE (tp_operacao) FROM winners WHERE tp_operacao <> 'D'
),
states AS (
    SELECT 'filed' AS state, * FROM filed
    UNION ALL SELECT 'reissued', * FROM reissued
    UNION ALL SELECT 'revised', * FROM revised
    UNION ALL SELECT DISTINCT 'current', * FROM revised WHERE id_etapa IS NOT NULL
    UNION ALL SELECT 'current', * FROM revised WHERE id_etapa IS NULL
)
SELECT
    state,
    nr_ano_referencia,
    sg_empresa_icao,
    count(*) AS total_voos,
    CAST(sum(coalesce(nr_passag_pagos, 0)) AS BIGINT) AS total_passag_pagos,
    sum(CASE WHEN isnan(kg_carga_paga) THEN 0 ELSE coalesce(kg_carga_paga, 0) END) AS total_kg_carga
FROM states
WHERE cd_di IN ('0', '2')
GROUP BY ALL
