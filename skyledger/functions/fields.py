"""Strict casting and type inference for string fields.

Expressions are built as SQL strings: a file has over a hundred columns, and parsing one string is much
faster than building the same expression through many Column API calls.
"""

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN + r"(\.0*+)?",
    "bigint": _INTEGER_PATTERN + r"(\.0*+)?",
    "double": r"[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}

# Candidate types for inference, narrowest first. String is the fallback for any value.
INFERRED_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp_ntz")

# Dates that are valid in every year. Validating 29 February is left to Spark.
_VALID_DATE_PATTERN = r"[1-9][0-9]{3}-((0[1-9]|1[0-2])-(0[1-9]|1[0-9]|2[0-8])|(0[13-9]|1[0-2])-(29|30)|(0[13578]|1[02])-31)"

# Strings that match the same pattern below have the same :func:`compatible_types_mask`.
SAME_TYPE_PATTERNS = (
    r"[+-]?[0-9]{1,9}",
    r"[^\x00-9tTfF].*|[tTfF].{5,}",
    r"[+-]?[0-9]+\.[0-9]+",
    r"[+-]?[1-9][0-9]{10,17}",
    _VALID_DATE_PATTERN,
    _VALID_DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
)


def full_match_expr(text: str, pattern: str) -> str:
    """Build SQL that checks whether ``text`` fully matches a regular expression."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def strict_cast_expr(text: str, data_type: str) -> str:
    """Build SQL that casts ``text`` to ``data_type``, yielding null for malformed values.

    This is stricter than a plain cast, which accepts ``NaN``, ``12d`` or a bare year, and it avoids the cost
    of an exception for each invalid value. Integers may end in ``.0``, as in spreadsheet exports.
    """
    if data_type == "string":
        return text
    cast_input = (
        f"substring_index({text}, '.', 1)" if data_type in ("int", "bigint") else text
    )
    return f"CASE WHEN {full_match_expr(text, _TYPE_PATTERNS[data_type])} THEN try_cast({cast_input} AS {data_type}) END"


def compatible_types_mask(text: str) -> str:
    """Build SQL for a bitmask of the :data:`INFERRED_TYPES` compatible with a non-empty ``text``.

    A bitwise AND over a column gives the types compatible with all of its values.
    """

    def to_mask(*data_types: str) -> int:
        return sum(1 << INFERRED_TYPES.index(data_type) for data_type in data_types)

    numeric_mask = to_mask("int", "bigint", "double")
    # Fast path: most fields are words or single digits, so classify those with comparisons instead of regexes.
    return f"""CASE
        WHEN {text} >= ':' THEN
            IF(octet_length({text}) <= 5 AND lower({text}) IN ('true', 'false'), {to_mask("boolean")}, 0)
        WHEN {text} >= '0' AND octet_length({text}) = 1 THEN {numeric_mask}
        WHEN {full_match_expr(text, _INTEGER_PATTERN)} THEN CASE
            WHEN octet_length({text}) < 10 THEN {numeric_mask}
            WHEN try_cast({text} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN {numeric_mask}
            WHEN try_cast({text} AS bigint) IS NOT NULL THEN {to_mask("bigint", "double")}
            ELSE {to_mask("double")} END
        WHEN {full_match_expr(text, _TYPE_PATTERNS["double"])} THEN {to_mask("double")}
        WHEN {strict_cast_expr(text, "timestamp_ntz")} IS NULL THEN 0
        WHEN octet_length({text}) = 10 THEN {to_mask("date", "timestamp_ntz")}
        ELSE {to_mask("timestamp_ntz")} END"""


def narrowest_type(mask: str) -> str:
    """Build SQL for the narrowest type name in a :func:`compatible_types_mask`; ``string`` if it is 0 or null."""
    when_clauses = " ".join(
        f"WHEN getbit({mask}, {bit}) = 1 THEN '{name}'"
        for bit, name in enumerate(INFERRED_TYPES)
    )
    return f"CASE {when_clauses} ELSE 'string' END"


def excluded_types_mask(texts: str) -> str:
    """Build SQL for a bitmask of the types incompatible with any element of an array of non-empty ``texts``.

    The mask is encoded as an ASCII character. No value is compatible with every type, so the mask is 0
    only for an empty array.
    """
    incompatible_mask = (
        f"{(1 << len(INFERRED_TYPES)) - 1} - {compatible_types_mask('text')}"
    )
    return f"char(aggregate({texts}, 0, (mask, text) -> mask | ({incompatible_mask})))"


def type_left(misfits: int) -> str:
    """Return the narrowest type not excluded by ``misfits``, or ``string`` if the column has no values.

    ``misfits`` is the bitwise OR of :func:`excluded_types_mask` over the column.
    """
    return next(
        (
            name
            for bit, name in enumerate(INFERRED_TYPES)
            if misfits and not misfits >> bit & 1
        ),
        "string",
    )
