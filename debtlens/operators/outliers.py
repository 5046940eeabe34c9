"""Find panel amounts that are out of scale with their own series, such as unit slips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.operators.clean import PANEL_SQL

#: Amounts at least this many times above or below the typical one are listed, in series with so many amounts.
FACTOR, LEAST_AMOUNTS = 100, 5


def suspicious_amounts(panel: DataFrame) -> DataFrame:
    """Amounts a hundred times larger or smaller than the median size of their country's series.

    Rows that share country, series, year and amount count once. Signs don't
    matter and zeros are left out, as flows may be negative or nil. Series with
    fewer than five amounts say too little and give no rows.
    """
    keys = ["country_code", "series_code"]
    amounts = panel.filter("debt_value_usd != 0").select(*keys, "year", "debt_value_usd").distinct()
    size = F.abs(F.col("debt_value_usd")).cast("double")
    # One series has few distinct amounts, a handful for each year.
    typical = amounts.groupBy(*keys).agg(F.median(size).alias("typical_usd"), F.count(F.lit(1)).alias("__n")).filter(F.col("__n") >= LEAST_AMOUNTS)
    found = amounts.join(typical.drop("__n"), keys).filter((size >= FACTOR * F.col("typical_usd")) | (FACTOR * size <= F.col("typical_usd")))
    return found.select(*keys, "year", "debt_value_usd", "typical_usd", (size / F.col("typical_usd")).alias("times_typical"))


SUSPICIOUS_AMOUNTS_SQL = PANEL_SQL + f""",
sizes AS (SELECT DISTINCT country_code, series_code, year, debt_value_usd, abs(CAST(debt_value_usd AS DOUBLE)) AS size FROM panel WHERE debt_value_usd <> 0),
typical AS (SELECT country_code, series_code, median(size) AS typical_usd FROM sizes GROUP BY ALL HAVING count(*) >= {LEAST_AMOUNTS})
SELECT country_code, series_code, year, debt_value_usd, typical_usd, size / typical_usd AS times_typical
FROM sizes JOIN typical USING (country_code, series_code)
WHERE size >= {FACTOR} * typical_usd OR {FACTOR} * size <= typical_usd
"""
