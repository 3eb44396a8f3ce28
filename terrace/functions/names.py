"""SQL quoting and escaping for identifiers and paths that contain dots, spaces or quotes."""

from collections.abc import Iterable


def quote(name: str) -> str:
    """Return ``name`` as a backtick-quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Return each of ``names`` as a backtick-quoted identifier."""
    return [quote(name) for name in names]


def format_identifier_list(names: Iterable[str]) -> str:
    """Format ``names`` as a comma-separated list of quoted identifiers."""
    return ", ".join(quote_all(names))


def sql_string_literal(value: object) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
