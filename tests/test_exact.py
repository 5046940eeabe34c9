"""Comparisons, percentages and rankings whose answers were worked out by hand."""

from __future__ import annotations

import os
import subprocess
import sys
from decimal import Decimal

from pyspark.sql import functions as F

from debtlens.functions.numbers import exceeds_share, percent_of
from debtlens.operators import analytics, report
from debtlens.operators.star import Star

PANEL = "country_name string, country_code string, region string, income_group string, series_code string, series_name string, measure_type string, year int, debt_value_usd decimal(24,4), value_billions_usd double"
FACT = "debt_id long, country_code string, indicator_code string, year int, debt_value_usd decimal(24,4), value_billions_usd decimal(20,8)"
HEADLINE = "DT.DOD.DECT.CD"


def _star(spark, rows):
    """A star of (country, indicator, amount) rows of one year."""
    countries = spark.createDataFrame(sorted({(c, c) for c, _, _ in rows}), "country_code string, country_name string")
    indicators = spark.createDataFrame(sorted({(i, i) for _, i, _ in rows}), "indicator_code string, indicator_name string")
    facts = [(n, c, i, 2022, Decimal(v), None) for n, (c, i, v) in enumerate(rows)]
    return Star(countries, indicators, spark.createDataFrame(facts, FACT))


def test_percentages_round_once_and_fit_large_totals(spark):
    cases = [("1000", "2000000001", 0.0), ("1000", "2000000000", 0.0001), ("-1000", "2000000000", -0.0001), ("1", "3", 33.3333), ("2", "3", 66.6667), ("5", "0", None), ("1" + "0" * 19, "1" + "0" * 27, 0.0), ("9" * 19, "1" + "0" * 21, 1.0)]
    rows = spark.createDataFrame([(i, Decimal(p), Decimal(w)) for i, (p, w, _) in enumerate(cases)], "i int, p decimal(24,4), w decimal(38,4)")
    assert [r[0] for r in rows.orderBy("i").select(percent_of(F.col("p"), F.col("w"))).collect()] == [c[2] for c in cases]
    assert rows.where("i = 3").select(exceeds_share(F.col("p"), F.col("w"), 0.3333333)).first()[0]


def test_equal_amounts_are_not_above_their_mean(spark):
    assert analytics.countries_above_average(_star(spark, [(c, HEADLINE, "0.1") for c in "abc"])).count() == 0
    close = _star(spark, [("a", HEADLINE, "20000000000000.0002"), ("b", HEADLINE, "20000000000000.0000")])
    assert [r.country_name for r in analytics.countries_above_average(close).collect()] == ["a"]
    assert analytics.indicators_above_average(_star(spark, [(c, i, "0.1") for c in "abc" for i in ("x", "y")])).count() == 0


def test_rankings_hold_more_rows_than_the_stored_summary(spark):
    rows = [(f"c{i:02}", f"C{i:02}", "r", "g", HEADLINE, "External debt stocks, total", "Stock", 2022, Decimal(10**9), 1.0) for i in range(30)]
    s = report.from_panel(spark.createDataFrame(rows, PANEL))
    assert abs(report.top_n_concentration(s, 25).first().top_n_share_pct - 100 * 25 / 30) < 1e-9
    assert report.ranked_country_table(s, 25).count() == 25


PUBLISH = """
import sys
from debtlens.plans.queries import publish_star
from debtlens.session import local_session
rows = publish_star(local_session(cores=2, checkpoint_dir=sys.argv[1]), sys.argv[2]).collect()
print("published", len(rows))
"""


def test_two_sessions_publish_into_one_folder(scratch, data_dir):
    environment = os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    for _ in range(2):
        command = [sys.executable, "-c", PUBLISH, scratch, f"{data_dir}/sf0.001"]
        run = subprocess.run(command, capture_output=True, text=True, env=environment, cwd=scratch, timeout=180)
        assert "published 3" in run.stdout, run.stderr[-3000:]
