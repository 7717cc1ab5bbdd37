"""Escaping of source file column names for use in SQL expressions."""


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
