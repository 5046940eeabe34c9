"""Column expressions shared by the jobs: trimming, parsing, labelling, formatting."""

from debtlens.functions.classify import is_relevant, measure_type
from debtlens.functions.formatting import grouped_int, money, pct
from debtlens.functions.numbers import (
    AMOUNT_TYPE,
    SUM_TYPE,
    as_sum,
    exceeds_share,
    mean_of,
    parse_amount,
    percent_of,
    to_billions,
    to_fact_billions,
)
from debtlens.functions.text import WHITESPACE, snake_case, trim_text

__all__ = [
    "AMOUNT_TYPE",
    "SUM_TYPE",
    "WHITESPACE",
    "as_sum",
    "exceeds_share",
    "grouped_int",
    "is_relevant",
    "mean_of",
    "measure_type",
    "money",
    "parse_amount",
    "pct",
    "percent_of",
    "snake_case",
    "to_billions",
    "to_fact_billions",
    "trim_text",
]
