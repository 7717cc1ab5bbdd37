"""Match CSV fields by name across files with different columns or column order.

Spark applies a CSV schema by position, which would silently misalign such files. The distinct headers,
called *layouts*, are therefore collected first. Their union defines the table's columns, and each layout
gives the column positions for the files that use it.
"""

import csv
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger import workspace
from skyledger.functions import fields
from skyledger.functions.names import quoted
from skyledger.schema import FILE_PATH, LINE_BYTES

log = logging.getLogger(__name__)

CSV_EXTENSION = ".csv"
ENCODINGS = ("iso-8859-1", "utf-8")
HEADER = "header"
LAYOUT = "layout"
SLOTS = "slots"


class CsvError(RuntimeError):
    """Raised when the CSV files cannot be read."""


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Quoting follows RFC 4180, and multiline records are not supported.

    The encoding must be one of :data:`ENCODINGS`, and the separator a single ASCII character.
    """

    encoding: str = "iso-8859-1"
    separator: str = ","

    def __post_init__(self) -> None:
        if self.encoding.lower() not in ENCODINGS:
            raise ValueError(
                f"The encoding must be one of {ENCODINGS}, not {self.encoding}."
            )
        if (
            len(self.separator) != 1
            or not self.separator.isascii()
            or self.separator in '"\r\n'
        ):
            raise ValueError(f"{self.separator!r} cannot separate fields.")

    def parser_options(self) -> dict[str, str]:
        """Return the Spark CSV parser options for this dialect."""
        return {
            "sep": self.separator,
            "quote": '"',
            "escape": '"',
            "mode": "PERMISSIVE",
        }

    def decode(self, col_name: str) -> Column:
        """Decode a binary column to a string, replacing bytes that are invalid in the encoding."""
        if self.encoding.lower() == "utf-8":
            return F.make_valid_utf8(F.col(col_name).cast("string"))
        return F.decode(col_name, self.encoding)

    def names(self, header: bytes) -> list[str]:
        """Parse a header line into field names."""
        return next(
            csv.reader(
                [header.decode(self.encoding, "replace")], delimiter=self.separator
            )
        ) or [""]


@dataclass(frozen=True)
class Layout:
    """A distinct header: its :func:`layout_key`, its ordered field names and the number of files that use it."""

    key: int
    names: Sequence[str]
    files: int


def layout_key(header_col: str) -> Column:
    """Hash a binary header column into the compact key that identifies a record's layout."""
    return F.xxhash64(header_col)


def collect_distinct_headers(headers_df: DataFrame) -> list[Row]:
    """Collect each distinct ``header`` with its ``layout`` key and ``files`` count, most common first.

    Expects one input row per file.
    """
    distinct_df = headers_df.groupBy(HEADER).agg(
        F.count("*").alias("files"), F.min(FILE_PATH).alias("first_file")
    )
    rows = distinct_df.withColumn(LAYOUT, layout_key(HEADER)).collect()
    return sorted(rows, key=lambda row: (-row.files, row.first_file))


def positional_schema(num_fields: int) -> str:
    """Return a DDL schema of string fields named ``f0``, ``f1`` and so on."""
    return ", ".join(f"f{position} string" for position in range(num_fields))


class Layouts:
    """The layouts of a set of files, built from the rows returned by :func:`collect_distinct_headers`.

    Records hold their raw strings in the positional :attr:`fields` ``f0``, ``f1`` and so on. A layout's ``slots``
    array maps each position to an index into :attr:`names`. Expression size therefore scales with the number of
    distinct positions a name appears at, not with the number of layouts.
    """

    def __init__(self, headers: Sequence[Row], dialect: Dialect):
        self.dialect = dialect
        self.layouts = [
            Layout(row[LAYOUT], dialect.names(bytes(row[HEADER])), row.files)
            for row in headers
        ]
        self.width = max((len(layout.names) for layout in self.layouts), default=1)
        self.fields = [f"f{position}" for position in range(self.width)]
        self._positions: dict[str, dict[int, int]] = defaultdict(dict)
        for layout in self.layouts:
            for position, name in enumerate(layout.names):
                self._positions[name].setdefault(layout.key, position)
        self.names = list(self._positions)
        self._numbers = {name: index for index, name in enumerate(self.names)}

    def split(self, lines_df: DataFrame) -> DataFrame:
        """Parse ``line_bytes`` of any layout and append the positional :attr:`fields`."""
        text = self.dialect.decode(LINE_BYTES)
        options = self.dialect.parser_options()
        # The generator blocks predicate pushdown, which would otherwise parse each line twice.
        return lines_df.select(
            "*",
            F.inline(F.array(F.from_csv(text, positional_schema(self.width), options))),
        )

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add the ``slots`` for each row's ``layout``. Duplicate header names use only their first position."""
        slots = {layout.key: [-1] * len(layout.names) for layout in self.layouts}
        for name, positions in self._positions.items():
            for key, position in positions.items():
                slots[key][position] = self._numbers[name]
        schema = pa.schema({LAYOUT: pa.int64(), SLOTS: pa.list_(pa.int32())})
        table = pa.table([list(slots), list(slots.values())], schema=schema)
        lookup_df = df.sparkSession.createDataFrame(table)
        return df.join(
            (
                F.broadcast(lookup_df)
                if table.nbytes <= workspace.BROADCAST_LIMIT_BYTES
                else lookup_df
            ),
            LAYOUT,
        )

    def positions(self) -> dict[int, list[int | None]]:
        """Map each layout key to the position of each of :attr:`names`, with ``None`` for names the layout lacks."""
        return {
            layout.key: [by_key.get(layout.key) for by_key in self._positions.values()]
            for layout in self.layouts
        }

    def text_of(self, name: str) -> str:
        """Return a SQL expression for field ``name``, or null if it is missing. Requires :meth:`with_slots`."""
        position_by_layout = self._positions.get(name, {})
        positions = sorted(set(position_by_layout.values()))
        if len(positions) == 1 and len(position_by_layout) == len(self.layouts):
            return f"f{positions[0]}"
        when_clauses = " ".join(
            f"WHEN get({SLOTS}, {pos}) = {self._numbers[name]} THEN f{pos}"
            for pos in positions
        )
        return f"CASE {when_clauses} END" if when_clauses else "string(NULL)"

    def column_names(
        self, types: Mapping[str, str], taken: Sequence[str] = ()
    ) -> dict[str, str]:
        """Map each name in the headers or ``types`` to a unique output column name that is not in ``taken``."""
        names = list(dict.fromkeys([*self.names, *types]))
        return dict(zip(names, _deduplicate_column_names(names, types, taken)))

    def columns(self, types: Mapping[str, str], taken: Sequence[str] = ()) -> list[str]:
        """Return select expressions for :meth:`column_names`. Columns in ``types`` are cast; the rest stay strings."""
        return [
            f"{fields.strict_cast_expr(self.text_of(name), types.get(name, 'string'))} AS {quoted(alias)}"
            for name, alias in self.column_names(types, taken).items()
        ]

    def infer_types(self, records_df: DataFrame) -> DataFrame:
        """Infer each column's narrowest ``data_type``, and count its ``files`` and non-empty (``filled``) values.

        Each task shuffles only one type mask per layout and position, never the values themselves.
        """
        file_counts = {layout.key: layout.files for layout in self.layouts}
        position_rows = [
            {
                LAYOUT: key,
                "position": position,
                "column_name": name,
                "files": file_counts[key],
            }
            for name, positions in self._positions.items()
            for key, position in positions.items()
        ]
        arrow_types = {
            LAYOUT: pa.int64(),
            "position": pa.int32(),
            "column_name": pa.string(),
            "files": pa.int64(),
        }
        columns_df = records_df.sparkSession.createDataFrame(
            pa.Table.from_pylist(position_rows, pa.schema(arrow_types))
        )
        # Building the array in a separate step leaves few enough columns for whole-stage codegen downstream.
        values_df = records_df.selectExpr(
            LAYOUT, f"explode(array(array({', '.join(self.fields)}))) AS values"
        )
        type_masks_df = (
            values_df.selectExpr(LAYOUT, "posexplode(values) AS (position, value)")
            .filter("value != ''")
            .groupBy(LAYOUT, "position")
            .agg(
                F.expr(f"bit_and({fields.compatible_types_mask('value')}) AS fits"),
                F.expr("count(*) AS filled"),
            )
        )
        return (
            columns_df.join(type_masks_df, [LAYOUT, "position"], "left")
            .groupBy("column_name")
            .agg(
                F.expr(fields.narrowest_type("bit_and(fits)")).alias("data_type"),
                F.expr("sum(files) AS files"),
                F.expr("coalesce(sum(filled), 0) AS filled"),
            )
        )


def _deduplicate_column_names(
    names: Sequence[str], preferred: Mapping[str, str], taken: Sequence[str]
) -> list[str]:
    """Make names unique under Spark's case-insensitive resolution by appending underscores on collision."""
    used_names = {name.lower() for name in taken}
    aliases = {}
    for name in sorted(names, key=lambda name: name not in preferred):
        alias = name or "unnamed"
        while alias.lower() in used_names:
            alias += "_"
        if alias != name:
            log.warning("The field %r is loaded as column %s", name, alias)
        used_names.add(alias.lower())
        aliases[name] = alias
    return [aliases[name] for name in names]
