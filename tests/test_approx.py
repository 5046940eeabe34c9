"""Approximate variants against their exact versions on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from debtlens.config import DEFAULT_CONFIG
from debtlens.operators import dashboard as D
from debtlens.operators import star as S
from debtlens.operators import summaries as P
from debtlens.plans.workspace import Workspace


@pytest.fixture(scope="module")
def ws(spark, data_dir):
    return Workspace.from_parquet(spark, os.path.join(data_dir, "sf0.01"))


def test_approx_profile_is_exact_but_for_the_distinct_counts(ws):
    exact = P.quality_profile(ws.inputs).first().asDict()
    approx = P.approx_quality_profile(ws.inputs).first().asDict()
    for name, value in exact.items():
        if name in ("countries", "indicators"):
            assert abs(approx[name] - value) <= 0.05 * value
        else:
            assert approx[name] == value


def test_approx_median_is_within_one_percent_of_the_middle_rank(ws):
    filled = D.fill_unknown(ws.panel_rows.select(*[c for c in S.SERVING_COLUMNS if c != "debt_id"]))
    exact = D.kpis(filled).first()
    approx = D.kpis(filled, approximate=True).first()
    assert (approx.total_debt_usd, approx.country_count, approx.indicator_count) == (
        exact.total_debt_usd, exact.country_count, exact.indicator_count)
    values = sorted(
        float(r[0]) for r in filled.filter(
            (F.col("series_code") == DEFAULT_CONFIG.headline_code) & (F.col("year") == DEFAULT_CONFIG.main_year)
        ).select("debt_value_usd").collect()
    )
    n = len(values)
    ranks = [i for i, v in enumerate(values) if v == approx.median_country_debt_usd]
    assert ranks and min(abs(r - (n - 1) / 2) for r in ranks) <= max(1.0, 0.01 * n)
