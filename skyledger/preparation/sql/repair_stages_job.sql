-- The clean table after miswritten codes, periods and natures are repaired, with the columns that changed.
WITH tidied AS (
    SELECT
        *,
        list_transform(
            [sg_empresa_icao, sg_icao_origem, sg_icao_destino],
            lambda code: translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        ) AS tidy,
        year(dh_partida) BETWEEN 2000 AND 2025 AS datable
    FROM flight_stages
),
coded AS (
    SELECT
        *,
        CASE WHEN sg_empresa_icao NOT IN (SELECT sg_empresa_icao FROM airlines)
            AND tidy[1] IN (SELECT sg_empresa_icao FROM airlines) THEN tidy[1] ELSE sg_empresa_icao END AS airline,
        CASE WHEN sg_icao_origem NOT IN (SELECT sg_icao FROM airports)
            AND tidy[2] IN (SELECT sg_icao FROM airports) THEN tidy[2] ELSE sg_icao_origem END AS origin,
        CASE WHEN sg_icao_destino NOT IN (SELECT sg_icao FROM airports)
            AND tidy[3] IN (SELECT sg_icao FROM airports) THEN tidy[3] ELSE sg_icao_destino END AS destination,
        regexp_replace(cd_di, '^ *0*([0-9])(\.0)? *$', '\1') AS code,
        CASE WHEN datable AND coalesce(nr_ano_referencia NOT BETWEEN 2000 AND 2025, true)
            THEN year(dh_partida) ELSE nr_ano_referencia END AS year,
        CASE WHEN datable AND coalesce(nr_mes_referencia NOT BETWEEN 1 AND 12, true)
            THEN month(dh_partida) ELSE nr_mes_referencia END AS month
    FROM tidied
),
repaired AS (
    SELECT
        coded.*,
        CASE a.nm_pais = b.nm_pais WHEN true THEN 'Doméstica' WHEN false THEN 'Internacional' ELSE ds_natureza_etapa END
            AS nature
    FROM coded
    LEFT JOIN airports AS a ON a.sg_icao = origin
    LEFT JOIN airports AS b ON b.sg_icao = destination
)
SELECT
    id_etapa,
    airline AS sg_empresa_icao,
    code AS cd_di,
    origin AS sg_icao_origem,
    destination AS sg_icao_destino,
    coalesce(nr_passag_pagos, 0) AS nr_passag_pagos,
    CASE WHEN isnan(kg_carga_paga) THEN 0 ELSE coalesce(kg_carga_paga, 0) END AS kg_carga_paga,
    year AS nr_ano_referencia,
    month AS nr_mes_referencia,
    nature AS ds_natureza_etapa,
    concat_ws(
        ',',
        CASE WHEN airline IS DISTINCT FROM repaired.sg_empresa_icao THEN 'sg_empresa_icao' END,
        CASE WHEN code IS DISTINCT FROM repaired.cd_di THEN 'cd_di' END,
        CASE WHEN origin IS DISTINCT FROM repaired.sg_icao_origem THEN 'sg_icao_origem' END,
        CASE WHEN destination IS DISTINCT FROM repaired.sg_icao_destino THEN 'sg_icao_destino' END,
        CASE WHEN year IS DISTINCT FROM repaired.nr_ano_referencia THEN 'nr_ano_referencia' END,
        CASE WHEN month IS DISTINCT FROM repaired.nr_mes_referencia THEN 'nr_mes_referencia' END,
        CASE WHEN nature IS DISTINCT FROM repaired.ds_natureza_etapa THEN 'ds_natureza_etapa' END
    ) AS repairs
FROM repaired
WHERE code IN ('0', '2')
