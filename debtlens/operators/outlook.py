"""Payments that fall due after the last reported year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.config import DEFAULT_CONFIG
from debtlens.functions.numbers import as_sum
from debtlens.operators.clean import panel_sql

#: The export's years with scheduled payments, and the measure types that are payments.
FIRST_YEAR, LAST_YEAR = 2023, 2032
PAYMENTS = ("debt_service", "principal_repayment", "interest_payment")


def debt_service_outlook(panel: DataFrame) -> DataFrame:
    """Total and heaviest year of the payments due, per country and debt-service series.

    ``panel`` is the cleaned panel of the years ahead. Rows of one series and
    year add up; of equal years, the earliest is the heaviest. Series overlap,
    so they are never added together.
    """
    due = panel.filter(F.col("measure_type").isin(*PAYMENTS)).groupBy("country_code", "series_code", "year").agg(as_sum(F.sum("debt_value_usd")).alias("due"))
    heaviest = F.max_by(F.struct("year", "due"), F.struct("due", -F.col("year")))
    ahead = due.groupBy("country_code", "series_code").agg(  # at most one row a year
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), as_sum(F.sum("due")).alias("total_due_usd"), heaviest.alias("peak")
    )
    return ahead.select(
        "country_code", "series_code", "first_year", "last_year", "total_due_usd", F.col("peak.year").alias("peak_year"), F.col("peak.due").alias("peak_due_usd")
    )


DEBT_SERVICE_OUTLOOK_SQL = panel_sql(DEFAULT_CONFIG.with_years(FIRST_YEAR, LAST_YEAR)) + f""",
due AS (
  SELECT country_code, series_code, year, CAST(sum(debt_value_usd) AS DECIMAL(38,4)) AS due
  FROM panel WHERE measure_type IN ({", ".join(f"'{p}'" for p in PAYMENTS)}) GROUP BY ALL
)
SELECT country_code, series_code, min(year) AS first_year, max(year) AS last_year, CAST(sum(due) AS DECIMAL(38,4)) AS total_due_usd,
       first(year ORDER BY due DESC, year) AS peak_year, first(due ORDER BY due DESC, year) AS peak_due_usd
FROM due GROUP BY ALL
"""
