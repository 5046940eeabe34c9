"""Analytical queries on a small invented star: ties, boundaries, empty years."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from debtlens.config import HEADLINE_CODE, PanelConfig
from debtlens.operators import analytics as A
from debtlens.operators.star import Star
from debtlens.plans import jobs

CONFIG = PanelConfig(main_year=2022)
H = HEADLINE_CODE


def make_star(spark, facts, countries=None, indicators=None):
    countries = countries or [
        ("AAA", "Aland", "Al", "R1", "High", "L", "C"),
        ("BBB", "Borduria", "Bo", "R1", "Low", "L", "C"),
        ("CCC", "Carpania", "Ca", "R2", None, "L", "C"),
        ("DDD", "Dukla", "Du", "R2", "Low", "L", "C"),
        ("EEE", "Evaria", "Ev", "R3", "Low", "L", "C"),
        ("FFF", "Aland", "Al2", "R3", "Low", "L", "C"),  # two codes share one name
    ]
    indicators = indicators or [
        (H, "External debt stocks, total", "total_external_debt_stock", None, None, None),
        ("S1", "Debt service", "debt_service", None, None, None),
        ("S2", "Debt service", "debt_service", None, None, None),  # shares S1's name
    ]
    fact_rows = [(i + 1, c, ind, y, Decimal(v), Decimal(v) / Decimal(10**9)) for i, (c, ind, y, v) in enumerate(facts)]
    return Star(
        spark.createDataFrame(countries, "country_code string, country_name string, short_name string, region string, "
                                         "income_group string, lending_category string, currency_unit string"),
        spark.createDataFrame(indicators, "indicator_code string, indicator_name string, measure_type string, "
                                          "topic string, source string, short_definition string"),
        spark.createDataFrame(fact_rows, "debt_id long, country_code string, indicator_code string, year int, "
                                         "debt_value_usd decimal(24,4), value_billions_usd decimal(20,8)"),
    )


@pytest.fixture()
def ranks_star(spark):
    # Headline amounts 9, 7, 5, 5, 1 (in billions) in 2022.
    b = 10**9
    facts = [("AAA", H, 2022, 9 * b), ("BBB", H, 2022, 7 * b), ("CCC", H, 2022, 5 * b), ("DDD", H, 2022, 5 * b),
             ("EEE", H, 2022, 1 * b), ("AAA", H, 2021, 4 * b), ("AAA", "S1", 2022, 9 * b), ("AAA", "S2", 2022, 1)]
    return make_star(spark, facts)


def test_rank_ties_share_and_skip(ranks_star):
    got = [(r.country_name, r.debt_rank) for r in A.rank_countries(ranks_star, CONFIG).collect()]
    assert sorted(r for _, r in got) == [1, 2, 3, 3, 5]


def test_top_three_per_indicator_keeps_ties(ranks_star):
    rows = A.top_countries_per_indicator(ranks_star, CONFIG).filter("indicator_name = 'External debt stocks, total'")
    assert sorted(r.indicator_rank for r in rows.collect()) == [1, 2, 3, 3]


def test_dominant_indicator_breaks_ties_by_code(ranks_star):
    rows = {r.country_name: r.dominant_indicator for r in A.dominant_indicator(ranks_star, CONFIG).collect()}
    # Aland's headline and S1 both hold 9 billion: the smaller code wins.
    assert rows["Aland"] == ("External debt stocks, total" if H < "S1" else "Debt service")
    assert len(rows) == 5


def test_threshold_and_band_boundaries(spark):
    facts = [("AAA", H, 2022, 10**9), ("BBB", H, 2022, 10**10), ("CCC", H, 2022, 10**11), ("DDD", H, 2022, 0),
             ("EEE", H, 2022, -5)]
    star = make_star(spark, facts)
    above = A.records_above(star, CONFIG).collect()
    assert sorted(r.country_name for r in above) == ["Borduria", "Carpania"]
    bands = {r.country_name: r.debt_category for r in A.debt_bands(star, CONFIG).collect()}
    assert bands == {"Aland": "Low Debt", "Borduria": "Medium Debt", "Carpania": "High Debt",
                     "Dukla": "Low Debt", "Evaria": "Low Debt"}


def test_share_above_five_percent_is_strict(spark):
    # Shares of exactly 5% and of 5.00004% of the headline total.
    exact = make_star(spark, [("AAA", H, 2022, 5), ("BBB", H, 2022, 95)])
    assert A.countries_above_share(exact, CONFIG).filter("country_name = 'Aland'").count() == 0
    above = make_star(spark, [("AAA", H, 2022, 500000), ("BBB", H, 2022, 9499992)])
    rows = A.countries_above_share(above, CONFIG).filter("country_name = 'Aland'").collect()
    assert [r.percentage_contribution for r in rows] == [5.0]


def test_names_shared_by_codes_merge_in_name_aggregates(spark):
    facts = [("AAA", H, 2022, 10), ("FFF", H, 2022, 30), ("AAA", "S1", 2022, 1), ("AAA", "S2", 2022, 2)]
    star = make_star(spark, facts)
    totals = {r.country_name: r.total_external_debt_usd for r in A.total_by_country(star, CONFIG).collect()}
    assert totals == {"Aland": Decimal("40.0000")}
    per_name = {(r.indicator_name, r.measure_type): r.total_value_usd for r in A.total_by_indicator(star, CONFIG).collect()}
    assert per_name[("Debt service", "debt_service")] == Decimal("3.0000")
    avg = {r.country_name: r.average_external_debt_usd for r in A.average_by_country(star, CONFIG).collect()}
    assert avg == {"Aland": 20.0}
    counts = {r.country_name: r.indicator_count for r in A.indicators_per_country(star, CONFIG).collect()}
    assert counts == {"Aland": 3}


def test_cumulative_runs_per_code_in_year_then_id_order(spark):
    facts = [("AAA", H, 2021, 5), ("AAA", H, 2020, 1), ("AAA", H, 2021, 2), ("FFF", H, 2020, 100)]
    star = make_star(spark, facts)
    got = sorted((r.year, r.debt_value_usd, r.cumulative_external_debt_usd)
                 for r in A.cumulative_by_country(star, CONFIG).collect())
    assert got == [(2020, Decimal("1.0000"), Decimal("1.0000")), (2020, Decimal("100.0000"), Decimal("100.0000")),
                   (2021, Decimal("2.0000"), Decimal("8.0000")), (2021, Decimal("5.0000"), Decimal("6.0000"))]


def test_empty_reporting_year(spark):
    star = make_star(spark, [("AAA", H, 2020, 5)])
    assert A.global_total(star, CONFIG).count() == 0
    assert A.lowest_country(star, CONFIG).count() == 0
    assert A.highest_indicator(star, CONFIG).count() == 0
    stats = A.value_stats(star, CONFIG).collect()[0]
    assert tuple(stats) == (None, None, None)
    assert A.country_share(star, CONFIG).count() == 0


def test_zero_total_gives_null_share(spark):
    star = make_star(spark, [("AAA", H, 2022, 5), ("BBB", H, 2022, -5)])
    assert [r.percentage_contribution for r in A.country_share(star, CONFIG).collect()] == [None, None]
    assert A.countries_above_share(star, CONFIG).count() == 0


def test_first_records_from_numbered_and_unnumbered_fact(spark, ranks_star):
    numbered = [tuple(r) for r in A.first_records(ranks_star, 3).collect()]
    assert [r[0] for r in numbered] == [1, 2, 3]


def test_view_is_published_and_read_back(spark, ranks_star):
    rows = A.top_countries_view(ranks_star, CONFIG, n=2).collect()
    assert [r.country_name for r in rows] == ["Aland", "Borduria"]
    assert spark.catalog.tableExists("v_top_2_countries_external_debt_2022")


def test_suite_returns_the_rows_of_every_query(ranks_star):
    results = jobs.run_analytical_suite(ranks_star)
    answers = jobs.suite_answers(results).collect()
    for name in ("country_count", "highest_countries", "rank_countries", "dominant_indicator"):
        found = [json.loads(r.answer) for r in answers if r.query == name]
        rows = [r.asDict() for r in results[name].collect()]
        assert found and sorted(map(_plain, found)) == sorted(map(_plain, rows))


def _plain(row: dict) -> str:
    return str([(k, float(v) if isinstance(v, (int, float, Decimal)) else v) for k, v in row.items()])
