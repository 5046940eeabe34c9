"""Series relevance and measure-type labelling as native Spark expressions.

Both take their term lists from :class:`~debtlens.config.PanelConfig`, so the
rules are data rather than code and stay inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from debtlens.config import DEFAULT_CONFIG, PanelConfig


def _contains_any(lowered: Column, terms) -> Column:
    return reduce(lambda acc, term: acc | lowered.contains(term), terms[1:], lowered.contains(terms[0]))


def is_relevant(series_name: Column, config: PanelConfig = DEFAULT_CONFIG) -> Column:
    """True when the lower-cased name holds the unit term and at least one debt
    term; false for a null name."""
    lowered = F.lower(series_name)
    test = lowered.contains(config.unit_term) & _contains_any(lowered, config.debt_terms)
    return F.coalesce(test, F.lit(False))


def measure_type(series_name: Column, series_code: Column, config: PanelConfig = DEFAULT_CONFIG) -> Column:
    """Label of a series: the headline label for the headline code, otherwise
    the first name rule that matches, otherwise the fallback label."""
    lowered = F.lower(series_name)
    expr = F.when(series_code == F.lit(config.headline_code), F.lit(config.headline_label))
    for label, terms in config.measure_rules:
        expr = expr.when(_contains_any(lowered, terms), F.lit(label))
    return expr.otherwise(F.lit(config.fallback_label))
