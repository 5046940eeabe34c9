"""Display formats of the report and dashboard, as Spark expressions.

``format_number`` rounds the exact double half to even, as Python's format
specification does, so ``money`` and ``pct`` give the report's text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(billions: Column) -> Column:
    """'$1,234.50B'; the sign follows the symbol ('$-1.00B')."""
    return F.concat(F.lit("$"), F.format_number(billions.cast("double"), 2), F.lit("B"))


def pct(value: Column) -> Column:
    """'12.34%', with comma groups."""
    return F.concat(F.format_number(value.cast("double"), 2), F.lit("%"))


def grouped_int(value: Column) -> Column:
    """An integer with comma thousands groups ('12,345')."""
    return F.format_number(value.cast("long"), 0)
