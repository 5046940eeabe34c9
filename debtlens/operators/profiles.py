"""One profile per country for the report: figures, and a page of text made from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.config import DEFAULT_CONFIG, PanelConfig
from debtlens.functions.formatting import money, pct
from debtlens.functions.numbers import as_sum, to_billions
from debtlens.operators.ids import rank_by
from debtlens.operators.outlook import DEBT_SERVICE_OUTLOOK_SQL
from debtlens.operators.records import STOCKS_OWED_SQL
from debtlens.operators.star import STAR_SQL, dim_countries


def _percent(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, 100 * part.cast("double") / whole.cast("double"))


def country_profiles(panel: DataFrame, owed: DataFrame, due: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Debt, rank, weight in the region, growth, main creditor and payments ahead of each country.

    ``panel`` is the cleaned panel up to the reporting year, ``owed`` the
    creditor breakdown of debt stocks and ``due`` the outlook on payments.
    Countries without headline debt in the reporting year have no profile.
    """
    debt, base = F.col("debt_usd"), F.col("first.debt")
    yearly = panel.filter(F.col("series_code") == config.headline_code).groupBy("country_code", "year").agg(as_sum(F.sum("debt_value_usd")).alias("debt"))
    countries = yearly.groupBy("country_code").agg(  # at most one row a year
        F.max(F.when(F.col("year") == config.main_year, F.col("debt"))).alias("debt_usd"), F.min_by(F.struct("year", "debt"), "year").alias("first")
    )
    ranked = rank_by(countries.filter(debt.isNotNull()), "debt_usd", "debt_rank")
    largest = F.min_by(F.struct("counterpart_area_code", "amount_usd"), F.struct(-F.col("amount_usd"), "counterpart_area_code"))
    creditors = owed.groupBy("country_code").agg(largest.alias("main"))
    payments = due.groupBy("country_code").agg(F.max("total_due_usd").alias("due_usd"))
    joined = ranked.join(dim_countries(panel), "country_code").join(creditors, "country_code", "left").join(payments, "country_code", "left")
    in_region = F.sum(debt).over(Window.partitionBy("region"))
    return joined.select(
        "country_code",
        "country_name",
        "region",
        "debt_usd",
        "debt_rank",
        _percent(debt, in_region).alias("region_share_pct"),
        F.col("first.year").alias("first_year"),
        _percent(debt - base, base).alias("change_pct"),
        F.col("main.counterpart_area_code").alias("main_creditor_code"),
        F.col("main.amount_usd").alias("main_creditor_usd"),
        "due_usd",
    )


def profile_pages(profiles: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each profile as a Markdown page, ``page``. Lines without a figure are left out."""
    debt, owed, due = (money(to_billions(F.col(c))) for c in ("debt_usd", "main_creditor_usd", "due_usd"))
    lines = [
        F.concat(F.lit("# "), F.coalesce("country_name", "country_code")),
        F.lit(""),
        F.concat(F.lit(f"- External debt in {config.main_year}: "), debt, F.lit(", rank "), F.col("debt_rank").cast("string")),
        F.concat(F.lit("- Share of the debt of "), F.col("region"), F.lit(": "), pct(F.col("region_share_pct"))),
        F.concat(F.lit("- Change since "), F.col("first_year").cast("string"), F.lit(": "), pct(F.col("change_pct"))),
        F.concat(F.lit("- Largest debt to a single creditor: "), owed, F.lit(", to "), F.col("main_creditor_code")),
        F.concat(F.lit(f"- Largest series of payments due after {config.main_year}: "), due),
    ]
    return profiles.select("country_code", F.concat_ws("\n", *lines).alias("page"))


COUNTRY_PROFILES_SQL = STAR_SQL + f""",
headline AS (
  SELECT country_code, year, sum(debt_value_usd) AS debt FROM panel WHERE series_code = '{DEFAULT_CONFIG.headline_code}' GROUP BY ALL
),
bases AS (SELECT country_code, min(year) AS first_year, first(debt ORDER BY year) AS base FROM headline GROUP BY ALL),
owed AS ({STOCKS_OWED_SQL}),
main AS (SELECT * FROM owed QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY amount_usd DESC, counterpart_area_code) = 1),
ahead AS (SELECT country_code, max(total_due_usd) AS due_usd FROM ({DEBT_SERVICE_OUTLOOK_SQL}) GROUP BY ALL)
SELECT h.country_code, c.country_name, c.region, CAST(debt AS DECIMAL(38,4)) AS debt_usd, rank() OVER (ORDER BY debt DESC) AS debt_rank,
       100 * debt::DOUBLE / nullif(sum(debt) OVER (PARTITION BY c.region), 0)::DOUBLE AS region_share_pct,
       first_year, 100 * (debt - base)::DOUBLE / nullif(base, 0)::DOUBLE AS change_pct,
       main.counterpart_area_code AS main_creditor_code, main.amount_usd AS main_creditor_usd, due_usd
FROM headline h JOIN countries c USING (country_code) JOIN bases USING (country_code)
LEFT JOIN main USING (country_code) LEFT JOIN ahead USING (country_code)
WHERE year = {DEFAULT_CONFIG.main_year}
"""
