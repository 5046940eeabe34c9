"""The update of the published star and the account of cells, with answers written by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from debtlens.config import ID_COLUMNS
from debtlens.operators import audit, outliers, outlook, star
from debtlens.plans import jobs
from debtlens.plans.workspace import Workspace
from debtlens.sources import sinks
from debtlens.sources.raw import RawTables


def export(spark, rows, years=("y2020", "y2021", "y2022")) -> RawTables:
    """Rows are (country code, counterpart code, series code, amounts)."""
    names = {"A": "Debt service (current US$)", "B": "External debt stocks, total (current US$)", "C": "Population"}
    data = [(f"Land {c}", c, "Area", area, names[s], s, *amounts) for c, area, s, *amounts in rows]
    wide = spark.createDataFrame(data, ", ".join(f"{c} string" for c in (*ID_COLUMNS, *years)))
    country = spark.createDataFrame([("AAA", "North", "x"), ("AAA", "North", "y"), ("BBB", " ", "x"), ("CCC", None, "x")], "code string, region string, short_name string")
    return RawTables(wide, country, spark.createDataFrame([("A", "t")], "code string, topic string"))


ROWS = [
    ("AAA", "WLD", "A", "1", " 2 ", "-3.5"),
    ("AAA", "WLD", "A", "1", "2", "-3.5"),  # repeated after trimming
    ("AAA", "WLD", "B", "n/A", "..", None),
    ("AAA", "\tWLD", "B", "1,250,000", "1e20", "99999999999999999999.99995"),
    ("AAA", "wld", "A", "1", "1", "1"),
    ("AAA", "WLD", "C", "1", "1", "1"),
    ("BBB", "WLD", "A", "0", "inf", " "),
    ("CCC", "WLD", "A", "1d", "5", "NULL"),
    ("DDD", "WLD", "B", "7", "1E+3", "-"),
]


def test_every_cell_has_one_outcome(spark, scratch):
    ws = Workspace(export(spark, ROWS), materialise=False)
    counts, quarantine = jobs.cleaning_audit(ws, f"{scratch}/audit")
    assert {(r.country_code, r.outcome): r.cells for r in counts.collect()} == {
        ("AAA", "kept"): 3, ("AAA", "missing"): 3, ("AAA", "unreadable"): 1, ("AAA", "too_large"): 2,
        ("BBB", "kept"): 1, ("BBB", "missing"): 1, ("BBB", "unreadable"): 1,
        ("CCC", "unreadable"): 1, ("CCC", "no_region"): 1, ("CCC", "missing"): 1,
        ("DDD", "no_region"): 2, ("DDD", "unreadable"): 1,
    }
    held = {(r.country_code, r.series_code, r.year, r.amount_text) for r in quarantine.collect()}
    assert held == {
        ("AAA", "B", 2020, "1,250,000"), ("AAA", "B", 2021, "1e20"), ("AAA", "B", 2022, "99999999999999999999.99995"),
        ("BBB", "A", 2021, "inf"), ("CCC", "A", 2020, "1d"), ("DDD", "B", 2022, "-"),
    }
    cells = audit.classified_cells(ws.inputs)
    coverage = {(r.country_code, r.series_code): r.years_reported for r in audit.panel_coverage(cells, ws.layout).collect()}
    assert coverage == {("AAA", "A"): 3, ("AAA", "B"): 0, ("BBB", "A"): 1}
    assert sum(r.cells for r in audit.outcome_counts(cells).filter("outcome = 'kept'").collect()) == ws.panel_rows.distinct().select(*ID_COLUMNS, "year").distinct().count()


def contents(spark, database):
    return [sorted(map(str, spark.table(f"{database}.{name}").select(*sorted(spark.table(f"{database}.{name}").columns)).collect())) for name in sinks.STAR_TABLES]


def test_suspicious_amounts_and_payments_ahead(spark):
    rows = [("AAA", "S", year, str(v)) for year, v in enumerate([10, -20, 30, 0, 4000, "0.1", 20], 2010)] + [("AAA", "T", 2010 + i, "1") for i in range(4)] + [("AAA", "T", 2019, "900")] * 3
    panel = spark.createDataFrame(rows * 2, "country_code string, series_code string, year int, v string").selectExpr("*", "CAST(v AS decimal(24,4)) AS debt_value_usd")
    found = {(r.series_code, r.year, r.typical_usd, r.times_typical) for r in outliers.suspicious_amounts(panel).collect()}
    assert found == {("S", 2014, 20.0, 200.0), ("S", 2015, 20.0, 0.005), ("T", 2019, 1.0, 900.0)}

    due = panel.filter("series_code = 'T'").withColumn("measure_type", F.lit("debt_service"))
    ahead = outlook.debt_service_outlook(due.union(due.withColumn("measure_type", F.lit("debt_stock"))))
    assert [tuple(r) for r in ahead.collect()] == [("AAA", "T", 2010, 2019, Decimal(5408), 2019, Decimal(5400))]


def test_clean_panel_records_its_profile(spark, scratch):
    run = jobs.clean_panel_run(Workspace(export(spark, ROWS), materialise=False), f"{scratch}/clean")
    profile = run.profile.first()
    assert (profile.raw_rows, profile.dedup_rows, profile.filtered_rows, profile.raw_columns) == (9, 8, 6, 9)
    assert profile.cleaned_rows == run.panel.count() == 7  # AAA has two metadata rows
    assert spark.read.parquet(f"{scratch}/clean/quality_profile.parquet").count() == 1


@pytest.mark.parametrize("cells", [[("a", None), ("", "a")], [("ab", "c"), ("a", "bc")], [("1 2", ""), ("1", "2 ")], [(None, ""), ("", None)]])
def test_digests_tell_rows_apart(spark, cells):
    from debtlens.operators.summaries import row_digest

    table = spark.createDataFrame(cells * 2, "x string, y string")
    assert table.groupBy(row_digest(table)).agg(F.count("*").alias("n")).filter("n = 2").count() == 2
