"""Dashboard selections: each filter narrows exactly the datasets it should."""

from __future__ import annotations

from decimal import Decimal

from debtlens.config import HEADLINE_CODE
from debtlens.operators import dashboard as D

COLUMNS = ("debt_id long, country_code string, country_name string, short_name string, region string, "
           "income_group string, lending_category string, series_code string, series_name string, "
           "measure_type string, year int, debt_value_usd decimal(24,4), value_billions_usd double")


def serving(spark):
    h, s = HEADLINE_CODE, "S1"
    rows = [
        (1, "AAA", "Aland", "Al", "R1", None, "L", h, "Stock", "total_external_debt_stock", 2022, 40, 40e-9),
        (2, "BBB", "Borduria", "Bo", "R1", "", "L", h, "Stock", "total_external_debt_stock", 2022, 10, 10e-9),
        (3, "CCC", "Carpania", "Ca", None, "Low", "L", h, "Stock", "total_external_debt_stock", 2022, 20, 20e-9),
        (4, "DDD", "Dukla", "Du", "R2", "Low", "L", h, "Stock", "total_external_debt_stock", 2022, 30, 30e-9),
        (5, "AAA", "Aland", "Al", "R1", None, "L", s, "Service", "debt_service", 2022, 7, 7e-9),
        (6, "AAA", "Aland", "Al", "R1", None, "L", h, "Stock", "total_external_debt_stock", 2021, 35, 35e-9),
    ]
    typed = [r[:11] + (Decimal(r[11]), r[12]) for r in rows]
    return D.fill_unknown(spark.createDataFrame(typed, COLUMNS))


def test_unknown_labels(spark):
    rows = {r.debt_id: (r.region, r.income_group, r.lending_category) for r in serving(spark).collect()}
    assert rows[1] == ("R1", "Unknown", "L") and rows[2] == ("R1", "Unknown", "L") and rows[3][0] == "Unknown"


def test_measure_type_never_narrows_the_headline_datasets(spark):
    df = serving(spark)
    everything = D.Selection(2022, None, None)
    service = D.Selection(2022, None, "debt_service")
    assert D.headline_slice(df, service).count() == D.headline_slice(df, everything).count() == 4
    k_all, k_service = D.kpis(df, everything).first(), D.kpis(df, service).first()
    assert k_all.total_debt_usd == k_service.total_debt_usd == Decimal("100.0000")
    assert (k_all.indicator_count, k_service.indicator_count) == (2, 1)
    assert k_all.median_country_debt_usd == 25.0  # mean of the two middle values
    assert [r.series_name for r in D.indicator_leaders(df, service).collect()] == ["Service"]


def test_region_narrows_everything_but_the_year_facet(spark):
    df = serving(spark)
    r1 = D.Selection(2022, "R1", None)
    assert sorted(r.country_name for r in D.headline_slice(df, r1).collect()) == ["Aland", "Borduria"]
    assert [(r.region, r.debt_value_usd) for r in D.region_breakdown(df, r1).collect()] == [("R1", Decimal("50.0000"))]
    trend = D.country_trends(df, r1, n=1).collect()
    assert [(r.country_name, r.year) for r in trend] == [("Aland", 2021), ("Aland", 2022)]
    assert D.country_trends(df, r1, countries=[]).count() == 0
    options = {(r.facet, r.value): r.is_default for r in D.filter_options(df, r1, n=1).collect()}
    assert options[("year", "2022")] and not options[("year", "2021")]
    assert options[("region", "All")] and ("region", "Unknown") in options
    assert options[("country", "Aland")] and not options[("country", "Borduria")]
    assert ("country", "Dukla") not in options


def test_leaders_are_the_largest_shown_smallest_first(spark):
    df = serving(spark)
    leaders = [r.country_name for r in D.country_leaders(df, D.Selection(), n=3).collect()]
    assert leaders == ["Carpania", "Dukla", "Aland"]


def test_missing_year_defaults_to_the_latest(spark):
    df = serving(spark)
    options = {(r.facet, r.value): r.is_default for r in D.filter_options(df, D.Selection(2030)).collect()}
    assert options[("year", "2022")]
    kpis = D.kpis(df, D.Selection(2030)).first()
    assert kpis.total_debt_usd == Decimal("0.0000") and kpis.country_count == 0
    assert kpis.median_country_debt_usd is None
