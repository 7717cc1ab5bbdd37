"""Small test tables. All rows are synthetic, and many are deliberately malformed."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger import schema as s

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_STAGE_FIELDS = {
    name: _ARROW_TYPES[data_type] for name, data_type in s.STAGE_TYPES.items()
}
_CORE_FIELDS = {name: _STAGE_FIELDS[name] for name in s.CORE_COLUMNS}

SCHEMAS = {
    "flight_stages": _STAGE_FIELDS,
    "stage_revisions": {
        s.REVISION_ID: pa.int64(),
        s.OPERATION: pa.string(),
        s.REVISED_AT: pa.timestamp("us"),
        **_CORE_FIELDS,
    },
    "reissued_stages": {**_CORE_FIELDS, s.VERSION: pa.int32()},
    "stage_csv_lines": {
        s.FILE_PATH: pa.string(),
        s.LINE_NO: pa.int64(),
        s.LINE_BYTES: pa.binary(),
    },
    "airports": {
        s.AIRPORT_CODE: pa.string(),
        s.REGION: pa.string(),
        s.COUNTRY: pa.string(),
        s.LATITUDE: pa.float64(),
        s.LONGITUDE: pa.float64(),
    },
    "airlines": {s.AIRLINE: pa.string(), s.SUCCESSOR: pa.string()},
}

_COLUMN_ALIASES = {
    "id": s.STAGE_ID,
    "airline": s.AIRLINE,
    "code": s.STAGE_CODE,
    "origin": s.ORIGIN,
    "destination": s.DESTINATION,
    "passengers": s.PASSENGERS,
    "cargo": s.CARGO,
    "year": s.YEAR,
    "month": s.MONTH,
    "nature": s.NATURE,
    "aircraft": s.AIRCRAFT,
    "seats": s.SEATS,
    "distance": s.DISTANCE,
    "departed": s.DEPARTED_AT,
    "arrived": s.ARRIVED_AT,
    "filed": s.FILED_AT,
    "remark": s.REMARK,
    "message": s.REVISION_ID,
    "operation": s.OPERATION,
    "revised": s.REVISED_AT,
    "version": s.VERSION,
}
_STAGE_DEFAULTS = {
    "airline": "AAA",
    "code": "0",
    "origin": "X",
    "destination": "Y",
    "passengers": 1,
    "year": 2019,
    "month": 1,
}


def make_stage(**values):
    """Build a regular flight stage record, overriding the defaults with ``values``."""
    return {
        _COLUMN_ALIASES[name]: value
        for name, value in (_STAGE_DEFAULTS | values).items()
    }


def make_arrow_table(rows, table_name="flight_stages"):
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def make_df(spark, rows, table_name="flight_stages"):
    arrow_table = make_arrow_table(rows, table_name)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def write_tables(data_dir, **rows_by_table):
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(rows_by_table.get(table_name, []), table_name),
            Path(data_dir) / f"{table_name}.parquet",
        )
    return str(data_dir)


def write_files(base_dir, contents_by_path):
    """Write files from a mapping of relative path to text or bytes."""
    for relative_path, content in contents_by_path.items():
        path = Path(base_dir) / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            content.encode("iso-8859-1") if isinstance(content, str) else content
        )
    return str(base_dir)


def make_csv_line_rows(contents_by_path):
    """Convert a mapping of relative path to text into one row per line, with non-contiguous line numbers."""
    return [
        {
            s.FILE_PATH: path,
            s.LINE_NO: 5 + 2 * index,
            s.LINE_BYTES: line.encode("iso-8859-1"),
        }
        for path, text in contents_by_path.items()
        for index, line in enumerate(text.split("\n"))
    ]


# Covers a null in every column, four rejected codes, a route in both directions, a stage ending at its origin,
# months 0 and 13, years on and just outside the report period boundaries, and a tie for seventh place.
EDGE_CSV = """\
sg_empresa_icao,cd_di,sg_icao_origem,sg_icao_destino,nr_passag_pagos,kg_carga_paga,nr_ano_referencia,\
nr_mes_referencia,ds_natureza_etapa
AAA,0,SBGR,SBRJ,200,100.5,2019,1,Doméstica
AAA,2,SBRJ,SBGR,100,,2020,4,Doméstica
BBB,0,SBGR,KMIA,200,900.0,2018,7,Internacional
CCC,0,SBBR,SBBR,120,10.0,2024,12,Doméstica
DDD,0,SBGR,SBRJ,100,0.0,2017,1,Doméstica
,0,SBSP,SBRJ,90,5.25,2025,7,Doméstica
EEE,0,,SBGR,70,20.0,,1,Internacional
FFF,0,SBSP,,50,30.0,2020,,Doméstica
GGG,2,SBCF,SBSP,50,40.0,2020,13,
HHH,0,SBCF,SBSP,20,0.0,2021,0,Doméstica
III,0,SBKP,KMIA,,5000.0,2020,4,Internacional
AAA,1,SBGR,SBRJ,999,9.0,2019,1,Doméstica
AAA,D,SBGR,SBRJ,999,9.0,2019,1,Doméstica
AAA,,SBGR,SBRJ,999,9.0,2019,1,Doméstica
AAA,02,SBGR,SBRJ,999,9.0,2019,1,Doméstica"""

EDGE_CASE_FILES = {
    "edge.csv": EDGE_CSV,
    "a b/(c)+[d] 100%/é.csv": "\n".join(
        [
            'ds_observacao,"cd_di",extra,nr_passag_pagos,id_etapa,dh_partida,kg_carga_paga,nr_ano_referencia',
            '"portão, ""B"" \\ 2","0",1,120.0,1,2018-11-04 00:30:00,1e3,2018',
            " padded ,2,3000000000,120.5,2,2019-02-30 10:00:00,NaN,2019",
            '"",0,-7,12O,99999999999999999999,2019,"812,5",3000000000',
            "",
            "#cut short,0",
            "surplus,0,5,-3,4,,40 kg,2020,more,fields",
            'in"side,0,+6,7,5,,12d,2020',
            "x" * 20_000 + ",0,8,n/d,6,2020-01-01 00:00:00,-0.25,2020",
            "fine,0,9,10.00,7,2020-01-01 00:00:00,0.75,2020",
        ]
    ),
    "deep/er/still/deeper/copy.csv": EDGE_CSV,
    "header only.csv": "cd_di,flag,day",
    "types.csv": "flag,day,moment,ratio,huge,nothing\nTRUE,2020-02-29,2020-02-29,1,9223372036854775808,\n"
    "false,1999-12-31,2020-02-29 23:59:59,.5e-3,1,",
    "skipped.CSV": EDGE_CSV,
    "skipped.csv.bak": EDGE_CSV,
    "notes.txt": "not a table",
}


def make_edge_case_tables(num_stages=1_500, seed=7):
    """Generate tables with nulls, duplicates, ties, skewed keys and boundary values."""
    rng = random.Random(seed)
    # Full-width and supplementary-plane letters sort differently by code point than in UTF-16.
    airlines = ["AAA"] * 12 + [
        "BBB",
        "BBB",
        "CCC",
        "aaa",
        " AAA",
        "",
        "Outras",
        "Ｚ",
        "𝐀",
        "N/I",
        "DDD",
        "EEE",
        None,
    ]
    airports = ["HUB"] * 8 + [
        "A",
        "AB",
        "BC",
        "C",
        "D",
        "hub ",
        "",
        "1:",
        "Ｚ",
        "𝐀",
        "ſ",
        None,
    ]
    years = [
        2018,
        2019,
        2019,
        2020,
        2021,
        2022,
        2023,
        2024,
        2024,
        2025,
        2000,
        19,
        2**31 - 1,
        -(2**31),
        None,
    ]
    # The first timestamp is just before daylight saving time starts in the session time zone.
    base_times = [
        datetime(2018, 11, 3, 20),
        datetime(2019, 12, 29, 20),
        datetime(2021, 12, 31, 20),
        datetime(1969, 12, 31, 20),
    ]

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def make_random_stage():
        departed_at = rng.choice(base_times) + timedelta(
            minutes=15 * rng.randrange(60), microseconds=rng.choice([0, 0, 0, 1])
        )
        return make_stage(
            id=maybe_null(
                rng.choice([1, rng.randrange(900), rng.randrange(-(2**63), 2**63)])
            ),
            airline=rng.choice(airlines),
            code=rng.choice(["0"] * 12 + ["2", "2", "1", "02", " 0", "0.0", "", None]),
            origin=rng.choice(airports),
            destination=rng.choice(airports),
            passengers=maybe_null(
                rng.choice([0, 0, 10, 10, 50, -40, rng.randrange(300)])
            ),
            cargo=maybe_null(
                rng.choice([0.0, -0.0, float("nan"), -2.5, rng.randrange(4000) / 4])
            ),
            year=rng.choice(years),
            month=rng.choice([*range(1, 13), 1, 1, 0, -1, 13, None]),
            nature=rng.choice(
                ["Doméstica"] * 4 + ["Internacional", "Domestica", "", None]
            ),
            aircraft=maybe_null(
                rng.choice(["HOT"] * 30 + [f"P{index}" for index in range(60)])
            ),
            seats=maybe_null(rng.choice([0, 100, 180, -1, 2**31 - 1])),
            distance=maybe_null(rng.choice([0, 500, 1500, 20_000])),
            departed=maybe_null(departed_at),
            arrived=maybe_null(
                departed_at + timedelta(minutes=rng.choice([15, 30, 45, 90, 0, -30]))
            ),
            filed=maybe_null(
                departed_at
                + timedelta(
                    days=rng.choice([1, 1, 30, 400]), microseconds=rng.choice([0, 1])
                )
            ),
            remark=rng.choice([None, None, "", "portão 𝐀", "x" * 3_000]),
        )

    stages = [make_random_stage() for _ in range(num_stages)]
    stages += rng.choices(stages, k=num_stages // 10) + [
        make_stage(id=5, origin="HUB", destination="A")
    ] * (num_stages // 2)
    rng.shuffle(stages)

    revisions = [
        make_random_stage()
        | {
            s.REVISION_ID: revision_id,
            s.OPERATION: rng.choice(["I", "U", "U", "D", "u", None]),
            s.REVISED_AT: maybe_null(datetime(2024, 1, rng.randrange(1, 4))),
        }
        for revision_id in range(num_stages // 3)
    ]
    reissued = [
        row | {s.VERSION: rng.choice([2, 2, 3, None])}
        for row in stages
        if row[s.MONTH] in (1, 2, -1, None)
    ]
    reissued += [
        make_stage(year=2021, month=5, version=2),
        make_stage(year=2021, month=5, version=4, code="D"),
    ]
    reissued += [make_stage(year=2003, month=3, version=2, passengers=None)]
    airport_locations = [
        ("HUB", "North", "Home"),
        ("A", "South", "Home"),
        ("AB", "", "Home"),
        ("C", None, "Abroad"),
    ]
    airport_locations += [
        ("D", None, None),
        ("S", "North", "Home"),
        ("UNUSED", "North", "Home"),
    ]
    successors = {
        "AAA": "BBB",
        "BBB": "CCC",
        "CCC": "BBB",
        "DDD": "DDD",
        "EEE": "GONE",
        "Ｚ": "𝐀",
        "𝐀": "Ｚ",
        "N/I": None,
    }
    return {
        "flight_stages": stages,
        "stage_revisions": revisions + rng.choices(revisions, k=20),
        "reissued_stages": reissued,
        "stage_csv_lines": make_csv_line_rows(EDGE_CASE_FILES),
        "airports": [
            {
                s.AIRPORT_CODE: code,
                s.REGION: region,
                s.COUNTRY: country,
                s.LATITUDE: 3.0 * index,
                s.LONGITUDE: maybe_null(1.0),
            }
            for index, (code, region, country) in enumerate(airport_locations)
        ],
        "airlines": [
            {s.AIRLINE: code, s.SUCCESSOR: successor}
            for code, successor in successors.items()
        ],
    }
