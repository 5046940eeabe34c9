"""Account for every amount cell of the export: kept in the panel, or lost and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.config import DEFAULT_CONFIG, ID_COLUMNS, PanelConfig
from debtlens.functions.numbers import NUMBER_PATTERN, parse_amount
from debtlens.operators import clean
from debtlens.sources.raw import RawTables

#: Texts that stand for a missing amount, in lower case.
MISSING_TEXTS = ("", "..", "na", "n/a", "nan", "null", "none")
#: Outcomes of cells whose text is set aside for inspection.
UNUSABLE = ("unreadable", "too_large")


def classified_cells(normalised: RawTables, config: PanelConfig = DEFAULT_CONFIG, wide: DataFrame | None = None) -> DataFrame:
    """One row per kept wide row and requested year: the ids, ``year``, ``amount_text``, ``has_region`` and ``outcome``.

    The outcome is the first that fits: ``missing`` (null, blank or a text for a
    missing amount), ``unreadable`` (no finite decimal number), ``too_large``
    (10^20 or more, beyond the panel's type), ``no_region`` (no metadata row of
    the country names a region), ``kept``. Repeated metadata rows don't repeat
    cells. ``wide`` may supply the deduplicated rows of the panel's filter.
    """
    layout = clean.resolve_layout(normalised.data, config)
    cells = clean.year_cells(clean.filtered_wide(normalised, config) if wide is None else wide, layout)
    regions = clean.select_country_meta(normalised.country_meta).filter(F.col("region").isNotNull())
    placed = cells.join(regions.select(F.col("country_code").alias("__code")).distinct(), F.col("country_code") == F.col("__code"), "left")
    text = F.col("amount_text")
    outcome = (
        F.when(text.isNull() | F.lower(text).isin(*MISSING_TEXTS), "missing")
        .when(~text.rlike(NUMBER_PATTERN), "unreadable")
        .when(parse_amount(text).isNull(), "too_large")
        .when(F.col("__code").isNull(), "no_region")
        .otherwise("kept")
    )
    return placed.select(*ID_COLUMNS, "year", "amount_text", F.col("__code").isNotNull().alias("has_region"), outcome.alias("outcome"))


def outcome_counts(cells: DataFrame) -> DataFrame:
    """The number of cells per country and outcome."""
    return cells.groupBy("country_code", "outcome").agg(F.count(F.lit(1)).alias("cells"))


def unusable_amounts(cells: DataFrame) -> DataFrame:
    """The cells that hold something else than a usable amount, with their ids, year and text."""
    return cells.filter(F.col("outcome").isin(*UNUSABLE)).select(*ID_COLUMNS, "year", "amount_text", "outcome")


def panel_coverage(cells: DataFrame, layout: clean.Layout) -> DataFrame:
    """Per (country_code, series_code): how many of the requested years hold a
    finite amount, and that count as a share of the requested years.

    ``cells`` are the export's cells with their outcomes (see
    :func:`classified_cells`), so a series without any
    amount shows up with a coverage of 0. Countries without a region are no
    part of the panel and get no rows.
    """
    requested = len(layout.years)
    years = cells.filter("has_region").groupBy("country_code", "series_code", "year").agg(F.bool_or(F.col("outcome") == "kept").alias("kept"))
    return (
        years.groupBy("country_code", "series_code")
        .agg(F.count_if("kept").cast("long").alias("years_reported"))
        .select(
            "country_code",
            "series_code",
            "years_reported",
            F.lit(requested).cast("long").alias("years_requested"),
            (F.col("years_reported") / F.lit(float(requested))).alias("coverage"),
        )
        .orderBy("country_code", "series_code")
    )


# DuckDB restatement; it extends the CTEs of the panel statement.
CELLS_SQL = clean.PANEL_SQL + f""",
regions AS (SELECT DISTINCT code FROM cmeta WHERE region IS NOT NULL),
every_cell AS (
  SELECT country_name, country_code, series_name, series_code, CAST(substr(year_column, 2) AS INTEGER) AS year, amount_text
  FROM kept UNPIVOT INCLUDE NULLS (amount_text FOR year_column IN ({", ".join(f"y{y}" for y in range(DEFAULT_CONFIG.start_year, DEFAULT_CONFIG.end_year + 1))}))
),
cells AS (
  SELECT e.*, r.code IS NOT NULL AS has_region, CASE
      WHEN amount_text IS NULL OR lower(amount_text) IN ({", ".join(f"'{t}'" for t in MISSING_TEXTS)}) THEN 'missing'
      WHEN NOT regexp_full_match(amount_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'unreadable'
      WHEN TRY_CAST(amount_text AS DECIMAL(24,4)) IS NULL THEN 'too_large'
      WHEN r.code IS NULL THEN 'no_region' ELSE 'kept' END AS outcome
  FROM every_cell e LEFT JOIN regions r ON e.country_code = r.code
)
"""

CLEANING_AUDIT_SQL = CELLS_SQL + "SELECT country_code, outcome, count(*) AS cells FROM cells GROUP BY ALL"

PANEL_COVERAGE_SQL = CELLS_SQL + f"""
SELECT country_code, series_code, count(DISTINCT year) FILTER (outcome = 'kept') AS years_reported,
       CAST({DEFAULT_CONFIG.end_year - DEFAULT_CONFIG.start_year + 1} AS BIGINT) AS years_requested,
       years_reported / {float(DEFAULT_CONFIG.end_year - DEFAULT_CONFIG.start_year + 1)} AS coverage
FROM cells WHERE has_region GROUP BY ALL
"""
