"""Column expressions: trimming, header names, amount parsing, labelling, formats."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from debtlens.config import DEFAULT_CONFIG
from debtlens.functions import (
    exceeds_share,
    grouped_int,
    is_relevant,
    measure_type,
    money,
    parse_amount,
    pct,
    percent_of,
    snake_case,
    to_fact_billions,
    trim_text,
)


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_trim_removes_unicode_white_space_and_keeps_null_and_blank(spark):
    values = [" \tCôte d'Ivoire 　\x1c", "  ", None, "a b"]
    assert _one(spark, trim_text(F.col("v")), values) == ["Côte d'Ivoire", "", None, "a b"]


def test_trim_matches_python_strip():
    import debtlens.functions.text as text

    assert text.WHITESPACE == "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def test_snake_case_headers():
    assert snake_case("Counterpart-Area Name") == "counterpart_area_name"
    assert snake_case("  Short definition ") == "short_definition"
    assert snake_case("2010 [YR2010]") == "2010_yr2010"
    assert snake_case("__Income  Group__") == "income_group"


def test_parse_amount_keeps_numbers_and_drops_junk(spark):
    values = ["..", "", "NA", "NaN", "inf", "-inf", "N/A", "n/a", "-", "NULL", "1d", "1,250,000", "1_000",
              "١٢", "0x10", "2.5E+12", "-0", "0", "-5", "+5", ".5", "5.", "1.23455", "1e21"]
    got = _one(spark, parse_amount(F.col("v")), values)
    assert got[:14] == [None] * 14
    assert got[14] is None
    assert got[15:] == [Decimal("2500000000000.0000"), Decimal("0.0000"), Decimal("0.0000"), Decimal("-5.0000"),
                        Decimal("5.0000"), Decimal("0.5000"), Decimal("5.0000"), Decimal("1.2346"), None]


def test_relevance_needs_unit_and_term(spark):
    names = [
        "Debt service on external debt (current US$)",
        "Net flows on debt (CURRENT US$)",
        "Debt ratio (% of GNI)",
        "Net flows (current US$)",
        None,
        "Bonds, private nonguaranteed (current US$)",
    ]
    assert _one(spark, is_relevant(F.col("v")), names) == [True, True, False, False, False, True]


def test_measure_type_first_rule_wins(spark):
    rows = [
        ("External debt stocks, total (current US$)", DEFAULT_CONFIG.headline_code, "total_external_debt_stock"),
        ("Debt service, interest payments (current US$)", "A", "debt_service"),
        ("Debt stock reduction (current US$)", "B", "debt_stock"),
        ("Principal repayments, interest payments (current US$)", "C", "principal_repayment"),
        ("Interest payments on debt (current US$)", "D", "interest_payment"),
        ("Disbursements (current US$)", "E", "disbursement"),
        ("Commitments (current US$)", "F", "commitment"),
        ("Net transfers on debt (current US$)", "G", "net_flow"),
        ("Use of IMF credit (current US$)", "H", "imf_credit"),
        ("Debt forgiveness grants (current US$)", "I", "debt_relief"),
        ("TDS, bonds (current US$)", "J", "other_debt_monetary"),
    ]
    df = spark.createDataFrame([(n, c) for n, c, _ in rows], "name string, code string")
    got = [r[0] for r in df.select(measure_type(F.col("name"), F.col("code"))).collect()]
    assert got == [label for _, _, label in rows]


def test_money_and_pct_round_half_even_on_the_double(spark):
    values = [1234.5, -1.0, 0.125, 1234567.005, 0.0]
    assert _one(spark, money(F.col("v")), values, "v double") == [
        "$1,234.50B", "$-1.00B", "$0.12B", f"${1234567.005:,.2f}B", "$0.00B"]
    assert _one(spark, pct(F.col("v")), [12.345678, 1000.0], "v double") == ["12.35%", "1,000.00%"]
    assert _one(spark, grouped_int(F.col("v")), [12345, 0], "v long") == ["12,345", "0"]


def test_fact_billions_round_half_up(spark):
    values = [Decimal("1234567890.1250"), Decimal("5.0000"), Decimal("-5.0000")]
    got = _one(spark, to_fact_billions(F.col("v")), values, "v decimal(24,4)")
    assert got == [Decimal("1.23456789"), Decimal("0.00000001"), Decimal("-0.00000001")]


def test_share_test_is_exact_at_the_boundary(spark):
    # Shares of exactly 5% and of 5.00004% of a total of 100.
    df = spark.createDataFrame(
        [(Decimal("5.0000"), Decimal("100.0000")), (Decimal("5.0000"), Decimal("99.9992")),
         (Decimal("5.0000"), Decimal("0.0000"))],
        "v decimal(24,4), t decimal(38,4)",
    )
    rows = df.select(exceeds_share(F.col("v"), F.col("t"), 0.05), percent_of(F.col("v"), F.col("t"))).collect()
    assert [r[0] for r in rows] == [False, True, None]
    assert [r[1] for r in rows] == [5.0, 5.0, None]
