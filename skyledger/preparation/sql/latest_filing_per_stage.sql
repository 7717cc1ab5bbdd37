-- The last filing of each stage; ties go to the greatest values.
SELECT
    id_etapa, sg_empresa_icao, cd_di, sg_icao_origem, sg_icao_destino, nr_passag_pagos, kg_carga_paga,
    nr_ano_referencia, nr_mes_referencia, ds_natureza_etapa, dh_registro,
    count(*) OVER (PARTITION BY id_etapa) AS filings
FROM flight_stages
WHERE id_etapa IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_etapa
    ORDER BY
        dh_registro DESC NULLS LAST, sg_empresa_icao DESC NULLS LAST, cd_di DESC NULLS LAST,
        sg_icao_origem DESC NULLS LAST, sg_icao_destino DESC NULLS LAST, nr_passag_pagos DESC NULLS LAST,
        kg_carga_paga DESC NULLS LAST, nr_ano_referencia DESC NULLS LAST, nr_mes_referencia DESC NULLS LAST,
        ds_natureza_etapa DESC NULLS LAST
) = 1
