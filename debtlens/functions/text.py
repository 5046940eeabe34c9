"""Text expressions: Unicode trimming of cells and snake-casing of headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of every text cell: the characters Python's
# str.strip() removes by default (tab, line feed, vertical tab, form feed,
# carriage return, the four information separators, space, next line,
# no-break space, ogham space, the en quad to hair space block, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space).
WHITESPACE_CODEPOINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0,
    0x1680, 0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007,
    0x2008, 0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)

# The same set as a DuckDB string expression, for the SQL statements that
# restate the jobs.
WHITESPACE_SQL = " || ".join(f"chr({c})" for c in WHITESPACE_CODEPOINTS)


# The same set as a Spark SQL string literal body (unicode escapes).
WHITESPACE_SPARK_SQL = "".join(f"\\u{c:04X}" for c in WHITESPACE_CODEPOINTS)


def trim_sql(name: str, alias: str | None = None) -> str:
    """Spark SQL text of :func:`trim_text` over column ``name``; building one
    projection from text is much cheaper than from many Column objects."""
    return f"trim(BOTH '{WHITESPACE_SPARK_SQL}' FROM `{name}`) AS `{alias or name}`"


def trim_text(column: Column | str) -> Column:
    """Strip leading and trailing white space; null stays null, blank stays blank."""
    col = F.col(column) if isinstance(column, str) else column
    return F.trim(col, F.lit(WHITESPACE))


def snake_case(name: str) -> str:
    """Lower-case a header, turn every run outside ASCII letters and digits
    into one underscore and strip underscores at both ends."""
    kept = (c if c.isascii() and c.isalnum() else " " for c in name.lower())
    return "_".join("".join(kept).split())
