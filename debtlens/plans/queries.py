"""Named jobs over an export directory: each is ``f(spark, source_dir)`` and
returns a DataFrame.

``source_dir`` holds the Parquet tables ``debt_wide``, ``country_meta`` and
``series_meta``. Every call reads them afresh and builds the lazy plan from
the raw inputs; queries that never show ``debt_id`` use the unnumbered star,
which skips the numbering step but has the same rows and first-row choices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from debtlens.config import DEFAULT_CONFIG, PanelConfig
from debtlens.operators import analytics, audit, burden, dashboard, forecast, outliers, outlook, peers, records, report, star, summaries
from debtlens.plans import jobs
from debtlens.plans.workspace import Workspace
from debtlens.session import new_run_dir, scratch_dir, shared_dir
from debtlens.sources import processed, sinks


def workspace(spark: SparkSession, source_dir: str, config: PanelConfig = DEFAULT_CONFIG,
              numbered: bool = False, single_branch: bool = False) -> Workspace:
    """A workspace over ``source_dir``.

    Jobs that read only the numbered panel (``numbered=True``) skip writing the
    unnumbered one: numbering keeps its input for its own two passes and
    checkpoints the result, which then serves every branch. Jobs that read the
    panel in a single branch (``single_branch=True``) skip it too, since they
    scan the export once either way.
    """
    return Workspace.from_parquet(spark, source_dir, config, materialise=not (numbered or single_branch))


# Cleaning and star ------------------------------------------------------------


def clean_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numbered country x series x year panel. Its quality profile is
    recorded with it and can be read as the view ``panel_quality_profile``."""
    run = jobs.clean_panel_run(workspace(spark, source_dir, numbered=True), new_run_dir(spark, "clean-panel"))
    run.profile.createOrReplaceTempView("panel_quality_profile")
    return run.panel


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every amount cell, per country. The unusable amounts can
    be read as the view ``quarantined_amounts``."""
    counts, quarantine = jobs.cleaning_audit(workspace(spark, source_dir), new_run_dir(spark, "cleaning-audit"))
    quarantine.createOrReplaceTempView("quarantined_amounts")
    return counts


def debt_service_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments due after the last reported year, per country and series."""
    ahead = DEFAULT_CONFIG.with_years(outlook.FIRST_YEAR, outlook.LAST_YEAR)
    return outlook.debt_service_outlook(workspace(spark, source_dir, ahead, single_branch=True).panel_rows)


def counterpart_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each country owes to each creditor area in the reporting year."""
    ws = workspace(spark, source_dir, single_branch=True)
    return records.counterpart_breakdown(ws.inputs, ws.config)


def double_counted_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country, series and year records that totals count repeatedly."""
    ws = workspace(spark, source_dir, single_branch=True)
    return records.double_counted_records(ws.inputs, ws.config)


def suspicious_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts that are out of scale with their own series."""
    return outliers.suspicious_amounts(workspace(spark, source_dir).panel_rows)


def debt_burden(spark: SparkSession, source_dir: str) -> DataFrame:
    """External debt against income, exports and reserves, per country and year."""
    ws = workspace(spark, source_dir, DEFAULT_CONFIG.with_every_series(), single_branch=True)
    return burden.debt_burden(ws.likely_inputs, ws.config)


def distress_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of years since 1970 in which a country's arrears were high."""
    years = DEFAULT_CONFIG.with_every_series().with_years(burden.FIRST_CRISIS_YEAR, DEFAULT_CONFIG.end_year)
    ws = workspace(spark, source_dir, years, single_branch=True)
    return burden.distress_episodes(ws.likely_inputs, ws.config)


def debt_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debt stocks projected five years ahead, with the error of an earlier projection."""
    return forecast.debt_forecast(workspace(spark, source_dir, single_branch=True).panel_rows)


def similar_borrowers(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each country, the five that owe the most similar debts to the same creditors."""
    ws = workspace(spark, source_dir, single_branch=True)
    owed = records.counterpart_breakdown(ws.inputs, ws.config, measure="debt_stock")
    path = f"{scratch_dir(spark, 'owed')}/owed.parquet"  # small, and read once for each side of the comparison
    owed.select("country_code", "counterpart_area_code", "series_code", "amount_usd").write.parquet(path)
    return peers.similar_borrowers(spark.read.parquet(path))


def country_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a page on every country for the report; returns the figures in them."""
    ws = workspace(spark, source_dir, DEFAULT_CONFIG.with_years(DEFAULT_CONFIG.start_year, outlook.LAST_YEAR))
    return jobs.country_profiles(ws, new_run_dir(spark, "country-profiles"))


def dim_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return workspace(spark, source_dir).star_rows.countries


def dim_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    return workspace(spark, source_dir).star_rows.indicators


def fact_debt(spark: SparkSession, source_dir: str) -> DataFrame:
    return workspace(spark, source_dir, numbered=True).star.fact


def serving_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.serving_table(workspace(spark, source_dir, numbered=True).panel)


# Analytical queries -------------------------------------------------------------


def _rows(spark: SparkSession, source_dir: str, single_branch: bool = False) -> star.Star:
    return workspace(spark, source_dir, single_branch=single_branch).star_rows


def distinct_country_names(spark, source_dir):
    return analytics.distinct_country_names(_rows(spark, source_dir))


def country_count(spark, source_dir):
    return analytics.country_count(_rows(spark, source_dir))


def indicator_count(spark, source_dir):
    return analytics.indicator_count(_rows(spark, source_dir))


def first_records(spark, source_dir):
    return analytics.first_records(_rows(spark, source_dir))


def global_total(spark, source_dir):
    return analytics.global_total(_rows(spark, source_dir, single_branch=True))


def distinct_indicator_names(spark, source_dir):
    return analytics.distinct_indicator_names(_rows(spark, source_dir))


def records_per_country(spark, source_dir):
    return analytics.records_per_country(_rows(spark, source_dir))


def records_above(spark, source_dir):
    return analytics.records_above(_rows(spark, source_dir))


def value_stats(spark, source_dir):
    return analytics.value_stats(_rows(spark, source_dir, single_branch=True))


def record_count(spark, source_dir):
    return analytics.record_count(_rows(spark, source_dir, single_branch=True))


def total_by_country(spark, source_dir):
    return analytics.total_by_country(_rows(spark, source_dir))


def highest_countries(spark, source_dir):
    return analytics.highest_countries(_rows(spark, source_dir))


def average_by_country(spark, source_dir):
    return analytics.average_by_country(_rows(spark, source_dir))


def total_by_indicator(spark, source_dir):
    return analytics.total_by_indicator(_rows(spark, source_dir))


def highest_indicator(spark, source_dir):
    return analytics.highest_indicator(_rows(spark, source_dir))


def lowest_country(spark, source_dir):
    return analytics.lowest_country(_rows(spark, source_dir))


def total_by_country_indicator(spark, source_dir):
    return analytics.total_by_country_indicator(_rows(spark, source_dir))


def indicators_per_country(spark, source_dir):
    return analytics.indicators_per_country(_rows(spark, source_dir))


def countries_above_average(spark, source_dir):
    return analytics.countries_above_average(_rows(spark, source_dir))


def rank_countries(spark, source_dir):
    return analytics.rank_countries(_rows(spark, source_dir))


def highest_indicators(spark, source_dir):
    return analytics.highest_indicators(_rows(spark, source_dir))


def country_share(spark, source_dir):
    return analytics.country_share(_rows(spark, source_dir))


def top_countries_per_indicator(spark, source_dir):
    return analytics.top_countries_per_indicator(_rows(spark, source_dir))


def range_by_country(spark, source_dir):
    return analytics.range_by_country(_rows(spark, source_dir))


def top_countries_view(spark, source_dir):
    return analytics.top_countries_view(_rows(spark, source_dir))


def debt_bands(spark, source_dir):
    return analytics.debt_bands(_rows(spark, source_dir))


def cumulative_by_country(spark, source_dir):
    return analytics.cumulative_by_country(_rows(spark, source_dir))


def indicators_above_average(spark, source_dir):
    return analytics.indicators_above_average(_rows(spark, source_dir))


def countries_above_share(spark, source_dir):
    return analytics.countries_above_share(_rows(spark, source_dir))


def dominant_indicator(spark, source_dir):
    return analytics.dominant_indicator(_rows(spark, source_dir))


def year_over_year_change(spark, source_dir):
    """Headline debt per country and year with the change from the previous reported year."""
    return analytics.year_over_year_change(_rows(spark, source_dir))


# Profile and summaries ----------------------------------------------------------


def quality_profile(spark, source_dir):
    """Stage counts of the cleaning run and the panel's size, one row."""
    ws = workspace(spark, source_dir)
    return summaries.quality_profile(ws.inputs, ws.config)


def approx_quality_profile(spark, source_dir):
    ws = workspace(spark, source_dir)
    return summaries.approx_quality_profile(ws.inputs, ws.config)


def top_countries(spark, source_dir):
    return summaries.top_countries(workspace(spark, source_dir, single_branch=True).panel_rows)


def indicator_totals(spark, source_dir):
    return summaries.indicator_totals(workspace(spark, source_dir, single_branch=True).panel_rows)


def region_totals(spark, source_dir):
    return summaries.region_totals(workspace(spark, source_dir, single_branch=True).panel_rows)


def global_trend(spark, source_dir):
    return summaries.global_trend(workspace(spark, source_dir, single_branch=True).panel_rows)


def region_totals_by_year(spark, source_dir):
    return summaries.region_totals_by_year(workspace(spark, source_dir, single_branch=True).panel_rows)


def indicator_totals_by_year(spark, source_dir):
    return summaries.indicator_totals_by_year(workspace(spark, source_dir, single_branch=True).panel_rows)


def panel_coverage(spark, source_dir):
    """Share of requested years reported per country and series."""
    ws = workspace(spark, source_dir, single_branch=True)
    return audit.panel_coverage(audit.classified_cells(ws.inputs, ws.config), ws.layout)


def headline_summary(spark, source_dir):
    return summaries.headline_summary(workspace(spark, source_dir).panel_rows)


# Integrity ------------------------------------------------------------------------


# Dashboard --------------------------------------------------------------------------


def _filled(spark, source_dir, numbered: bool = False, single_branch: bool = False):
    ws = workspace(spark, source_dir, numbered=numbered, single_branch=single_branch)
    panel = ws.panel if numbered else ws.panel_rows
    serving = panel.select(*[c for c in star.SERVING_COLUMNS if c in panel.columns])
    return dashboard.fill_unknown(serving)


def fill_unknown(spark, source_dir):
    return _filled(spark, source_dir, numbered=True)


def filter_options(spark, source_dir):
    return dashboard.filter_options(_filled(spark, source_dir))


def slice_panel(spark, source_dir):
    return dashboard.slice_panel(_filled(spark, source_dir, numbered=True))


def headline_slice(spark, source_dir):
    return dashboard.headline_slice(_filled(spark, source_dir, single_branch=True))


def kpis(spark, source_dir):
    return dashboard.kpis(_filled(spark, source_dir))


def approx_kpis(spark, source_dir):
    return dashboard.kpis(_filled(spark, source_dir), approximate=True)


def country_leaders(spark, source_dir):
    return dashboard.country_leaders(_filled(spark, source_dir, single_branch=True))


def indicator_leaders(spark, source_dir):
    return dashboard.indicator_leaders(_filled(spark, source_dir, single_branch=True))


def country_trends(spark, source_dir):
    return dashboard.country_trends(_filled(spark, source_dir))


def region_breakdown(spark, source_dir):
    return dashboard.region_breakdown(_filled(spark, source_dir, single_branch=True))


# Report datasets ------------------------------------------------------------------------


def _summaries(spark, source_dir, with_profile: bool = False, single_branch: bool = False) -> report.Summaries:
    ws = workspace(spark, source_dir, single_branch=single_branch)
    if with_profile:
        profile, rows = summaries.profile_stages(ws.inputs, ws.config, panel=ws.panel_rows)
        return report.from_panel(rows, ws.config, profile)
    return report.from_panel(ws.panel_rows, ws.config)


def top_n_concentration(spark, source_dir):
    return report.top_n_concentration(_summaries(spark, source_dir))


def leading_region(spark, source_dir):
    return report.leading_region(_summaries(spark, source_dir))


def period_change(spark, source_dir):
    return report.period_change(_summaries(spark, source_dir, single_branch=True))


def insights(spark, source_dir):
    return report.insights(_summaries(spark, source_dir))


def key_metrics(spark, source_dir):
    return report.key_metrics(_summaries(spark, source_dir, with_profile=True))


def ranked_country_table(spark, source_dir):
    return report.ranked_country_table(_summaries(spark, source_dir, single_branch=True))


def region_table(spark, source_dir):
    return report.region_table(_summaries(spark, source_dir, single_branch=True))


def indicator_table(spark, source_dir):
    return report.indicator_table(_summaries(spark, source_dir, single_branch=True))


# Whole runs ---------------------------------------------------------------------------


def process_data_run(spark, source_dir):
    """Write every output of a processing run to a fresh folder under the
    shared folder; (output, rows) read back from the written tables."""
    ws = workspace(spark, source_dir, numbered=True)
    return jobs.process_data_run(ws, new_run_dir(spark, "processing")).counts


def profile_document(spark, source_dir):
    """Write the run's profile document and read it back as one flat row."""
    ws = workspace(spark, source_dir)
    output_dir = new_run_dir(spark, "profile")
    panel = ws.panel_rows
    files = [f"{name}.csv" for name in processed.output_names(ws.config.main_year)]
    profile, _ = summaries.profile_stages(ws.inputs, ws.config, panel=panel)
    document = sinks.profile_document(profile, files, summaries.headline_summary(panel, ws.config))
    sinks.write_profile_json(document, output_dir)
    return sinks.flatten_profile(processed.read_profile_json(spark, output_dir))


def publish_star(spark, source_dir):
    """Publish the star as catalog tables; (table_name, row_count) read back."""
    ws = workspace(spark, source_dir, numbered=True)
    return jobs.publish(ws, location=sinks.default_location(shared_dir(spark))).counts


def analytical_sql_suite(spark, source_dir):
    """Publish the star, then run the thirty analytical queries over the
    published tables; (position, query, answer) per row of their results."""
    ws = workspace(spark, source_dir, numbered=True)
    jobs.publish(ws, location=sinks.default_location(shared_dir(spark)))
    results = jobs.run_analytical_suite(jobs.published_star(spark), ws.config)
    return jobs.suite_answers(results)


def report_run(spark, source_dir):
    """Run the processing, then build every report dataset from its outputs."""
    ws = workspace(spark, source_dir, numbered=True)
    run = jobs.process_data_run(ws, new_run_dir(spark, "report"))
    return jobs.report_datasets(jobs.summaries_from_outputs(spark, run.output_dir))


def dashboard_refresh(spark, source_dir):
    """Every dashboard dataset for the default selection (reporting year, all
    regions, all measure types)."""
    return jobs.dashboard_refresh(_filled(spark, source_dir))


# DuckDB statement of the profile document read back as one flat row.
_FILES_SQL = "[" + ", ".join(f"'{n}.csv'" for n in processed.output_names(DEFAULT_CONFIG.main_year)) + "]"
PROFILE_DOCUMENT_SQL = (
    summaries.HEADLINE_SUMMARY_CTES_SQL
    + ", profile AS (" + summaries.QUALITY_PROFILE_SELECT_SQL + ")\n"
    + f"SELECT profile.*, {_FILES_SQL} AS generated_files, summary.* FROM profile, summary"
)
