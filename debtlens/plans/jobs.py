"""Whole runs: processing, publishing, the analytical suite, the report and a
dashboard refresh.

The processing run numbers the panel once (the numbered panel is read from
its checkpoint afterwards), writes the eight tables and the profile document,
and returns the row counts read back from what it wrote.
"""

from __future__ import annotations

from typing import Callable, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from debtlens.config import DEFAULT_CONFIG, ID_COLUMNS, PanelConfig
from debtlens.functions.formatting import money
from debtlens.operators import analytics, audit, clean, dashboard, outlook, profiles, records, report, star, summaries
from debtlens.plans.workspace import Workspace
from debtlens.session import scratch_dir
from debtlens.sources import processed, sinks


class CleanedPanel(NamedTuple):
    """The numbered panel and the one-row quality profile recorded with it."""

    panel: DataFrame
    profile: DataFrame


def clean_panel_run(ws: Workspace, output_dir: str) -> CleanedPanel:
    """Clean the panel and record its quality profile in ``output_dir``."""
    ws.layout
    panel = ws.panel
    profile, _ = summaries.profile_stages(ws.inputs, ws.config, panel=panel)
    path = f"{output_dir}/quality_profile.parquet"
    profile.write.parquet(path)
    return CleanedPanel(panel, panel.sparkSession.read.parquet(path))


def cleaning_audit(ws: Workspace, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cells per country and outcome, and the quarantined amounts, which are written to ``output_dir``."""
    likely = ws.raw._replace(data=clean.likely_counterpart(ws.raw.data, ws.config))
    inputs, path = clean.normalise_inputs(likely), f"{output_dir}/quarantine.parquet"
    columns = [*ID_COLUMNS, *(column for column, _ in ws.layout.years)]
    folder = scratch_dir(ws.spark, "kept-rows")  # both results read these few rows instead of the export
    clean.filtered_wide(inputs, ws.config).select(*columns).write.parquet(f"{folder}/rows.parquet")
    cells = audit.classified_cells(inputs, ws.config, wide=ws.spark.read.parquet(f"{folder}/rows.parquet"))
    audit.unusable_amounts(cells).write.parquet(path)
    return audit.outcome_counts(cells), ws.spark.read.parquet(path)


def country_profiles(ws: Workspace, output_dir: str, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write a table of all country profiles and a page of text for each country to ``output_dir``.

    The years of ``ws`` reach from the first of ``config`` to the last scheduled
    payments, so that one panel serves both. Page ``X`` lies in ``pages/country_code=X``.
    """
    panel = ws.panel_rows
    owed = records.counterpart_breakdown(ws.inputs, config, measure="debt_stock")
    due = outlook.debt_service_outlook(panel.filter(F.col("year") >= outlook.FIRST_YEAR))
    path = f"{output_dir}/profiles.parquet"
    profiles.country_profiles(panel.filter(F.col("year") <= config.end_year), owed, due, config).write.parquet(path)
    written = ws.spark.read.parquet(path)
    profiles.profile_pages(written, config).write.partitionBy("country_code").text(f"{output_dir}/pages")
    return written


class RunResult(NamedTuple):
    output_dir: str
    counts: DataFrame
    profile: DataFrame


def process_data_run(
    ws: Workspace,
    output_dir: str,
    approximate_profile: bool = False,
) -> RunResult:
    """Clean, model, summarise and write every output of one run.

    Fails as the cleaning job does when the layout is bad (no requested year
    column, a missing id column), before anything is written.
    """
    config = ws.config
    ws.layout
    panel = ws.panel
    model = star.build_star(panel)
    outputs = dict(
        zip(
            processed.output_names(config.main_year),
            (
                star.serving_table(panel),
                model.countries.orderBy(F.col("country_name").asc_nulls_last(), "country_code"),
                model.indicators.orderBy(F.col("indicator_name").asc_nulls_last(), "indicator_code"),
                model.fact,
                summaries.top_countries(panel, config),
                summaries.indicator_totals(panel, config),
                summaries.region_totals(panel, config),
                summaries.global_trend(panel, config),
            ),
        )
    )
    files = sinks.write_csv_outputs(outputs, output_dir)
    profile, _ = summaries.profile_stages(ws.inputs, config, approximate_profile, panel=panel)
    document = sinks.profile_document(profile, files, summaries.headline_summary(panel, config))
    sinks.write_profile_json(document, output_dir)

    spark = panel.sparkSession
    counts = None
    for name, table in processed.read_processed_tables(spark, output_dir, config.main_year).items():
        part = table.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("output"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    read_back = sinks.flatten_profile(processed.read_profile_json(spark, output_dir))
    return RunResult(output_dir, counts, read_back)


def publish(ws: Workspace, database: str = sinks.DATABASE, location: str | None = None,
            strict: bool = False) -> sinks.Published:
    """Publish the numbered star to the catalog."""
    model = ws.star
    return sinks.publish_star(ws.spark, model.countries, model.indicators, model.fact, database, location, strict)


def published_star(spark: SparkSession, database: str = sinks.DATABASE) -> star.Star:
    return star.Star(*(spark.table(f"`{database}`.`{name}`") for name in sinks.STAR_TABLES))


# The thirty analytical queries by their names.
ANALYTICAL_QUERIES: tuple[tuple[str, Callable[..., DataFrame]], ...] = (
    ("distinct_country_names", analytics.distinct_country_names),
    ("country_count", analytics.country_count),
    ("indicator_count", analytics.indicator_count),
    ("first_records", analytics.first_records),
    ("global_total", analytics.global_total),
    ("distinct_indicator_names", analytics.distinct_indicator_names),
    ("records_per_country", analytics.records_per_country),
    ("records_above", analytics.records_above),
    ("value_stats", analytics.value_stats),
    ("record_count", analytics.record_count),
    ("total_by_country", analytics.total_by_country),
    ("highest_countries", analytics.highest_countries),
    ("average_by_country", analytics.average_by_country),
    ("total_by_indicator", analytics.total_by_indicator),
    ("highest_indicator", analytics.highest_indicator),
    ("lowest_country", analytics.lowest_country),
    ("total_by_country_indicator", analytics.total_by_country_indicator),
    ("indicators_per_country", analytics.indicators_per_country),
    ("countries_above_average", analytics.countries_above_average),
    ("rank_countries", analytics.rank_countries),
    ("highest_indicators", analytics.highest_indicators),
    ("country_share", analytics.country_share),
    ("top_countries_per_indicator", analytics.top_countries_per_indicator),
    ("range_by_country", analytics.range_by_country),
    ("top_countries_view", analytics.top_countries_view),
    ("debt_bands", analytics.debt_bands),
    ("cumulative_by_country", analytics.cumulative_by_country),
    ("indicators_above_average", analytics.indicators_above_average),
    ("countries_above_share", analytics.countries_above_share),
    ("dominant_indicator", analytics.dominant_indicator),
)

_UNPARAMETERISED = {
    "distinct_country_names", "country_count", "indicator_count", "first_records", "distinct_indicator_names",
    "records_per_country", "record_count",
}


def run_analytical_suite(model: star.Star, config: PanelConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Every analytical query over one star, by name."""
    results = {}
    for name, query in ANALYTICAL_QUERIES:
        results[name] = query(model) if name in _UNPARAMETERISED else query(model, config)
    return results


def suite_answers(results: dict[str, DataFrame]) -> DataFrame:
    """The rows of all queries in one long table: (position, query, answer).

    ``answer`` is the row as a JSON object with all its columns, nulls too.
    """
    out = None
    for position, (name, df) in enumerate(results.items(), start=1):
        answer = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        part = df.select(F.lit(position).alias("position"), F.lit(name).alias("query"), answer.alias("answer"))
        out = part if out is None else out.unionByName(part)
    return out


# Report -----------------------------------------------------------------------


def summaries_from_outputs(spark: SparkSession, output_dir: str) -> report.Summaries:
    """The report's inputs read back from a processing run's outputs; the
    profile document's main year picks the summary tables."""
    document = processed.read_profile_json(spark, output_dir)
    main_year = document.select("summary.main_year").first()[0]
    tables = processed.read_processed_tables(spark, output_dir, int(main_year))
    names = processed.output_names(int(main_year))
    flat = sinks.flatten_profile(document)
    headline = flat.select(*summaries.SUMMARY_COLUMNS)
    return report.Summaries(
        tables[names[4]], tables[names[5]], tables[names[6]], tables[names[7]], headline,
        flat.select(*summaries.PROFILE_COLUMNS),
    )


def report_datasets(s: report.Summaries) -> DataFrame:
    """All report datasets in one long table: (dataset, position, label, detail, value).

    The tables are small by construction (five sentences, seven metrics, n
    leaders, one row per region), so numbering them with an unpartitioned
    window is cheap.
    """
    null_s = F.lit(None).cast("string")

    def numbered(df: DataFrame, dataset: str, order, label, detail, value) -> DataFrame:
        return df.select(
            F.lit(dataset).alias("dataset"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
            label.alias("label"), detail.alias("detail"), value.alias("value"),
        )

    metrics = report.key_metrics(s)
    metric_order = F.array_position(
        F.array(*[F.lit(m) for m in report.KEY_METRIC_LABELS]), F.col("metric")
    ).cast("int")
    regions = s.region_totals.select("region", "debt_value_usd", money(F.col("value_billions_usd")).alias("debt"))
    parts = [
        report.insights(s).select(
            F.lit("insights").alias("dataset"), "position", null_s.alias("label"), null_s.alias("detail"),
            F.col("text").alias("value"),
        ),
        metrics.select(
            F.lit("key_metrics").alias("dataset"), metric_order.alias("position"), F.col("metric").alias("label"),
            null_s.alias("detail"), "value",
        ),
        report.ranked_country_table(s).select(
            F.lit("ranked_country_table").alias("dataset"), "position", F.col("country_name").alias("label"),
            F.col("region").alias("detail"), F.col("debt").alias("value"),
        ),
        numbered(regions, "region_table", [F.desc("debt_value_usd"), F.asc("region")], F.col("region"), null_s,
                 F.col("debt")),
    ]
    for dataset, n in (("indicator_table", 10), ("indicator_table_short", 8)):
        top = s.indicator_totals.orderBy(F.desc("debt_value_usd"), F.asc("series_code")).limit(n)
        parts.append(numbered(top, dataset, [F.desc("debt_value_usd"), F.asc("series_code")],
                              F.col("series_name"), F.col("measure_type"), money(F.col("value_billions_usd"))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Dashboard ----------------------------------------------------------------------


def dashboard_datasets(filled: DataFrame, selection: dashboard.Selection = dashboard.Selection(),
                       config: PanelConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Every dataset the dashboard shows for one selection."""
    return {
        "filter_options": dashboard.filter_options(filled, selection, config),
        "kpis": dashboard.kpis(filled, selection, config),
        "country_leaders": dashboard.country_leaders(filled, selection, config),
        "indicator_leaders": dashboard.indicator_leaders(filled, selection),
        "country_trends": dashboard.country_trends(filled, selection, config),
        "region_breakdown": dashboard.region_breakdown(filled, selection, config),
        "headline_slice": dashboard.headline_slice(filled, selection, config),
    }


def dashboard_refresh(filled: DataFrame, selection: dashboard.Selection = dashboard.Selection(),
                      config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The refreshed datasets of one selection in one long table:
    (dataset, label, detail, year, amount_usd, billions_usd, count)."""
    d = dashboard_datasets(filled, selection, config)
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    null_a = F.lit(None).cast("decimal(38,4)")
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("long")

    def shape(df, dataset, label, detail, year, amount, billions, count):
        return df.select(
            F.lit(dataset).alias("dataset"), label.alias("label"), detail.alias("detail"), year.alias("year"),
            amount.cast("decimal(38,4)").alias("amount_usd"), billions.alias("billions_usd"), count.alias("count"),
        )

    kpi = d["kpis"]
    parts = [
        shape(d["filter_options"], "filter_options", F.col("facet"), F.col("value"), null_i, null_a, null_d,
              F.col("is_default").cast("long")),
        shape(kpi, "kpi_total", F.lit("total_debt_usd"), null_s, null_i, F.col("total_debt_usd"), null_d, null_l),
        shape(kpi, "kpi_countries", F.lit("country_count"), null_s, null_i, null_a, null_d, F.col("country_count")),
        shape(kpi, "kpi_indicators", F.lit("indicator_count"), null_s, null_i, null_a, null_d, F.col("indicator_count")),
        shape(kpi, "kpi_median", F.lit("median_country_debt_usd"), null_s, null_i, null_a,
              F.col("median_country_debt_usd"), null_l),
        shape(d["country_leaders"], "country_leaders", F.col("country_name"), F.col("region"), F.col("year"),
              F.col("debt_value_usd"), F.col("value_billions_usd"), null_l),
        shape(d["indicator_leaders"], "indicator_leaders", F.col("series_name"), F.col("measure_type"), null_i,
              F.col("debt_value_usd"), F.col("value_billions_usd"), null_l),
        shape(d["country_trends"], "country_trends", F.col("country_name"), F.col("country_code"), F.col("year"),
              F.col("debt_value_usd"), F.col("value_billions_usd"), null_l),
        shape(d["region_breakdown"], "region_breakdown", F.col("region"), null_s, null_i,
              F.col("debt_value_usd"), F.col("value_billions_usd"), null_l),
        shape(d["headline_slice"], "headline_slice", F.col("country_name"), F.col("income_group"), F.col("year"),
              F.col("debt_value_usd"), F.col("value_billions_usd"), null_l),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# DuckDB restatements of what the runs report, with the default parameters.
_Y = DEFAULT_CONFIG.main_year
_HC = DEFAULT_CONFIG.headline_code
_OUTPUT_COUNTS = (
    ("debt_cleaned_long", "SELECT COUNT(*) FROM panel"),
    ("countries", "SELECT COUNT(*) FROM countries"),
    ("indicators", "SELECT COUNT(*) FROM indicators"),
    ("debt_data", "SELECT COUNT(*) FROM debt_data"),
    (f"top_countries_total_external_debt_{_Y}",
     f"SELECT LEAST(COUNT(*), 20) FROM panel WHERE series_code = '{_HC}' AND year = {_Y}"),
    (f"indicator_totals_{_Y}",
     f"SELECT COUNT(*) FROM (SELECT DISTINCT series_code, series_name, measure_type FROM panel WHERE year = {_Y})"),
    (f"region_total_external_debt_{_Y}",
     f"SELECT COUNT(DISTINCT region) FROM panel WHERE series_code = '{_HC}' AND year = {_Y}"),
    ("global_total_external_debt_trend", f"SELECT COUNT(DISTINCT year) FROM panel WHERE series_code = '{_HC}'"),
)

PROCESS_DATA_RUN_SQL = star.STAR_SQL + "\n UNION ALL ".join(
    f"SELECT '{name}' AS output, CAST(({count}) AS BIGINT) AS rows" for name, count in _OUTPUT_COUNTS
)

PUBLISH_STAR_SQL = star.STAR_SQL + "\n UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST((SELECT COUNT(*) FROM {name}) AS BIGINT) AS row_count"
    for name in sinks.STAR_TABLES
)

