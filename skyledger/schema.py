"""Column names and types of the filings, and shared output column names.

Source columns keep the Portuguese names used in the published data.
"""

STAGE_ID = "id_etapa"
AIRLINE = "sg_empresa_icao"
STAGE_CODE = "cd_di"
ORIGIN = "sg_icao_origem"
DESTINATION = "sg_icao_destino"
PASSENGERS = "nr_passag_pagos"
CARGO = "kg_carga_paga"
YEAR = "nr_ano_referencia"
MONTH = "nr_mes_referencia"
NATURE = "ds_natureza_etapa"
FLIGHT_NUMBER = "nr_voo"
AIRCRAFT = "ds_matricula"
SEATS = "nr_assentos"
DISTANCE = "km_distancia"
DEPARTED_AT = "dh_partida"
ARRIVED_AT = "dh_chegada"
FILED_AT = "dh_registro"
REMARK = "ds_observacao"

STAGE_TYPES = {
    STAGE_ID: "bigint",
    AIRLINE: "string",
    STAGE_CODE: "string",
    ORIGIN: "string",
    DESTINATION: "string",
    PASSENGERS: "bigint",
    CARGO: "double",
    YEAR: "int",
    MONTH: "int",
    NATURE: "string",
    FLIGHT_NUMBER: "int",
    AIRCRAFT: "string",
    SEATS: "int",
    DISTANCE: "int",
    DEPARTED_AT: "timestamp_ntz",
    ARRIVED_AT: "timestamp_ntz",
    FILED_AT: "timestamp_ntz",
    REMARK: "string",
}

ROUTE = (ORIGIN, DESTINATION)
ANALYSIS_COLUMNS = (
    AIRLINE,
    STAGE_CODE,
    ORIGIN,
    DESTINATION,
    PASSENGERS,
    CARGO,
    YEAR,
    MONTH,
    NATURE,
)
CORE_COLUMNS = (STAGE_ID, *ANALYSIS_COLUMNS)

# The range of years with published filings; any other year is a data entry error.
FIRST_YEAR = 2000
LAST_YEAR = 2025

# Revision feed and reissued months.
REVISION_ID = "id_revisao"
OPERATION = "tp_operacao"
REVISED_AT = "dh_revisao"
VERSION = "nr_versao"

# Airport and airline reference tables.
AIRPORT_CODE = "sg_icao"
REGION = "nm_regiao"
COUNTRY = "nm_pais"
LATITUDE = "nr_latitude"
LONGITUDE = "nr_longitude"
SUCCESSOR = "sg_sucessora"

# Raw file lines.
FILE_PATH = "file_path"
LINE_NO = "line_no"
LINE_BYTES = "line_bytes"

# Output columns.
AIRPORT = "aeroporto"
POSITION = "posicao"
TOTAL_FLIGHTS = "total_voos"
TOTAL_PASSENGERS = "total_passag_pagos"
TOTAL_CARGO = "total_kg_carga"
MARKET_SHARE = "market_share_pct"
