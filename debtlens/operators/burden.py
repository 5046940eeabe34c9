"""How heavy a country's debt weighs, and when it fell behind on its payments.

Both jobs set the headline debt against other series of the export, for which
``config`` must keep every series in US dollars (``with_every_series``). An
export lists totals next to their parts under similar names, so each measure is
the largest matching amount of a country and year. Repeated rows don't change
that, so the export's rows are neither compared nor shuffled: one pass reduces
them to a row per country and year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.config import DEFAULT_CONFIG, PanelConfig
from debtlens.operators import clean
from debtlens.sources.raw import RawTables

#: First year of the search for debt crises, and the part of the debt that arrears exceed in one, in percent.
FIRST_CRISIS_YEAR, DISTRESS_PCT = 1970, 5


def _largest(inputs: RawTables, config: PanelConfig, measures: dict[str, Column]) -> DataFrame:
    """For each country and year, the largest amount that meets each condition."""
    wide = inputs.data.filter(clean.keep_predicate(config))
    amounts = clean.panel_rows(inputs, config, wide=wide)
    return amounts.groupBy("country_code", "year").agg(*[F.max(F.when(test, F.col("debt_value_usd"))).alias(name) for name, test in measures.items()])


def _named(*terms: str) -> Column:
    name = F.lower("series_name")
    found = name.contains(terms[0])
    for term in terms[1:]:
        found = found | name.contains(term)
    return found


def _percent(part: str, whole: str) -> Column:
    """Null when the divisor isn't positive."""
    return F.when(F.col(whole) > 0, 100 * F.col(part).cast("double") / F.col(whole).cast("double"))


def debt_burden(inputs: RawTables, config: PanelConfig = DEFAULT_CONFIG.with_every_series()) -> DataFrame:
    """Each country's external debt and debt service against income, exports and reserves, per year.

    ``inputs`` are trimmed. Years without an amount of external debt give no row.
    """
    measures = {
        "debt_usd": F.col("series_code") == config.headline_code,
        "service_usd": F.col("measure_type") == "debt_service",
        "income_usd": _named("gross national income", "gni ("),
        "exports_usd": _named("exports of goods"),
        "reserves_usd": _named("reserves"),
    }
    return _largest(inputs, config, measures).filter(F.col("debt_usd").isNotNull()).select(
        "country_code",
        "year",
        *measures,
        _percent("debt_usd", "income_usd").alias("debt_to_income_pct"),
        _percent("debt_usd", "exports_usd").alias("debt_to_exports_pct"),
        _percent("service_usd", "exports_usd").alias("service_to_exports_pct"),
        _percent("reserves_usd", "debt_usd").alias("reserves_to_debt_pct"),
    )


def distress_episodes(inputs: RawTables, config: PanelConfig = DEFAULT_CONFIG.with_every_series().with_years(FIRST_CRISIS_YEAR, DEFAULT_CONFIG.end_year)) -> DataFrame:
    """Runs of consecutive years in which a country's arrears exceeded five percent of its external debt.

    ``inputs`` are trimmed. Arrears are those on interest and on principal
    together; one that is missing or negative counts as none. A year without an
    amount of debt ends a run.
    """
    measures = {
        "debt": F.col("series_code") == config.headline_code,
        "interest": _named("interest arrears"),
        "principal": _named("principal arrears"),
    }
    nothing = F.lit(0).cast("decimal(24,4)")
    arrears = sum((F.greatest(F.col(kind), nothing) for kind in ("interest", "principal")), nothing)  # greatest() skips nulls
    years = _largest(inputs, config, measures).withColumn("arrears", arrears)
    distressed = years.filter((F.col("debt") > 0) & (100 * F.col("arrears") > DISTRESS_PCT * F.col("debt")))
    # Consecutive years less their position are equal. A country has one row a year at most.
    position = F.row_number().over(Window.partitionBy("country_code").orderBy("year"))
    runs = distressed.select("country_code", "year", (F.col("year") - position).alias("run"), _percent("arrears", "debt").alias("pct"))
    return runs.groupBy("country_code", "run").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("years"),
        F.max_by("year", F.struct("pct", -F.col("year"))).alias("peak_year"),
        F.max("pct").alias("peak_arrears_pct"),
    ).drop("run")


def _largest_sql(test: str) -> str:
    return f"max(debt_value_usd) FILTER ({test})"


DEBT_BURDEN_SQL = clean.panel_sql(DEFAULT_CONFIG.with_every_series()) + f""",
measures AS (
  SELECT country_code, year,
         {_largest_sql(f"series_code = '{DEFAULT_CONFIG.headline_code}'")} AS debt_usd,
         {_largest_sql("measure_type = 'debt_service'")} AS service_usd,
         {_largest_sql("series_name ILIKE '%gross national income%' OR series_name ILIKE '%gni (%'")} AS income_usd,
         {_largest_sql("series_name ILIKE '%exports of goods%'")} AS exports_usd,
         {_largest_sql("series_name ILIKE '%reserves%'")} AS reserves_usd
  FROM panel GROUP BY ALL
)
SELECT *, CASE WHEN income_usd > 0 THEN 100 * debt_usd::DOUBLE / income_usd::DOUBLE END AS debt_to_income_pct,
       CASE WHEN exports_usd > 0 THEN 100 * debt_usd::DOUBLE / exports_usd::DOUBLE END AS debt_to_exports_pct,
       CASE WHEN exports_usd > 0 THEN 100 * service_usd::DOUBLE / exports_usd::DOUBLE END AS service_to_exports_pct,
       CASE WHEN debt_usd > 0 THEN 100 * reserves_usd::DOUBLE / debt_usd::DOUBLE END AS reserves_to_debt_pct
FROM measures WHERE debt_usd IS NOT NULL
"""

DISTRESS_EPISODES_SQL = clean.panel_sql(DEFAULT_CONFIG.with_every_series().with_years(FIRST_CRISIS_YEAR, DEFAULT_CONFIG.end_year)) + f""",
measures AS (
  SELECT country_code, year, {_largest_sql(f"series_code = '{DEFAULT_CONFIG.headline_code}'")} AS debt,
         greatest(coalesce({_largest_sql("series_name ILIKE '%interest arrears%'")}, 0), 0)
         + greatest(coalesce({_largest_sql("series_name ILIKE '%principal arrears%'")}, 0), 0) AS arrears
  FROM panel GROUP BY ALL
),
distressed AS (SELECT country_code, year, 100 * arrears::DOUBLE / debt::DOUBLE AS pct FROM measures WHERE debt > 0 AND arrears * 20 > debt),
starts AS (
  SELECT d.*, (SELECT max(s.year) FROM distressed s WHERE s.country_code = d.country_code AND s.year <= d.year
               AND NOT EXISTS (FROM distressed b WHERE b.country_code = s.country_code AND b.year = s.year - 1)) AS first_year
  FROM distressed d
)
SELECT country_code, first_year, max(year) AS last_year, CAST(count(*) AS INTEGER) AS years,
       first(year ORDER BY pct DESC, year) AS peak_year, max(pct) AS peak_arrears_pct
FROM starts GROUP BY ALL
"""
