-- Nulls, distinct values and the longest text of each column.
WITH columns_seen (column_name, filled, distinct_count, longest) AS (
    SELECT 'id_etapa', count(id_etapa), count(DISTINCT id_etapa), NULL
    FROM flight_stages
    UNION ALL
    SELECT 'sg_empresa_icao', count(sg_empresa_icao), count(DISTINCT sg_empresa_icao), max(length(sg_empresa_icao))
    FROM flight_stages
    UNION ALL
    SELECT 'cd_di', count(cd_di), count(DISTINCT cd_di), max(length(cd_di))
    FROM flight_stages
    UNION ALL
    SELECT 'sg_icao_origem', count(sg_icao_origem), count(DISTINCT sg_icao_origem), max(length(sg_icao_origem))
    FROM flight_stages
    UNION ALL
    SELECT 'sg_icao_destino', count(sg_icao_destino), count(DISTINCT sg_icao_destino), max(length(sg_icao_destino))
    FROM flight_stages
    UNION ALL
    SELECT 'nr_passag_pagos', count(nr_passag_pagos), count(DISTINCT nr_passag_pagos), NULL
    FROM flight_stages
    UNION ALL
    SELECT 'kg_carga_paga', count(kg_carga_paga), count(DISTINCT kg_carga_paga), NULL
    FROM flight_stages
    UNION ALL
    SELECT 'nr_ano_referencia', count(nr_ano_referencia), count(DISTINCT nr_ano_referencia), NULL
    FROM flight_stages
    UNION ALL
    SELECT 'nr_mes_referencia', count(nr_mes_referencia), count(DISTINCT nr_mes_referencia), NULL
    FROM flight_stages
    UNION ALL
    SELECT 'ds_natureza_etapa', count(ds_natureza_etapa), count(DISTINCT ds_natureza_etapa),
        max(length(ds_natureza_etapa))
    FROM flight_stages
    UNION ALL
    SELECT 'nr_voo', count(nr_voo), count(DISTINCT nr_voo), NULL
    FROM flight_stages
    UNION ALL
    SELECT 'ds_matricula', count(ds_matricula), count(DISTINCT ds_matricula), max(length(ds_matricula))
    FROM flight_stages
    UNION ALL
    SELECT 'nr_assentos', count(nr_assentos), count(DISTINCT nr_assentos), NULL
    FROM flight_stages
    UNION ALL
    SELECT 'km_distancia', count(km_distancia), count(DISTINCT km_distancia), NULL
    FROM flight_stages
    UNION ALL
    SELECT 'dh_partida', count(dh_partida), count(DISTINCT dh_partida), NULL
    FROM flight_stages
    UNION ALL
    SELECT 'dh_chegada', count(dh_chegada), count(DISTINCT dh_chegada), NULL
    FROM flight_stages
    UNION ALL
    SELECT 'dh_registro', count(dh_registro), count(DISTINCT dh_registro), NULL
    FROM flight_stages
    UNION ALL
    SELECT 'ds_observacao', count(ds_observacao), count(DISTINCT ds_observacao), max(length(ds_observacao))
    FROM flight_stages
)
SELECT
    column_name,
    (SELECT count(*) FROM flight_stages) AS total_rows,
    (SELECT count(*) FROM flight_stages) - filled AS null_count,
    distinct_count,
    CAST(longest AS INTEGER) AS max_length
FROM columns_seen
