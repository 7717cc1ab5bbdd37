-- The rows whose stage number hashes into the lowest 2 %.
SELECT
    id_etapa, sg_empresa_icao, cd_di, sg_icao_origem, sg_icao_destino, nr_passag_pagos, kg_carga_paga,
    nr_ano_referencia, nr_mes_referencia, ds_natureza_etapa
FROM flight_stages
WHERE substr(md5('42|' || CAST(id_etapa AS VARCHAR)), 1, 8) < printf('%08x', 85899345)
