"""Sources and sinks: raw CSV exports, the written run outputs, the catalog
star and the streaming panel, each checked by a round trip."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F
from debtlens.plans import jobs
from debtlens.plans.workspace import Workspace
from debtlens.sources import processed
from debtlens.sources.raw import RawTables, read_raw_tables
from debtlens.streaming import panel_stream as ps

STOCK = "External debt stocks, total (current US$)"


def _write_latin1(path, text):
    with open(path, "w", encoding="iso-8859-1", newline="") as handle:
        handle.write(text)


def test_parquet_reader_casts_every_column_to_text(spark, scratch):
    path = os.path.join(scratch, "in")
    os.makedirs(path)
    spark.createDataFrame([(1, "a")], "code int, long_name string").write.parquet(os.path.join(path, "country_meta.parquet"))
    spark.createDataFrame([("S", "n")], "code string, indicator_name string").write.parquet(
        os.path.join(path, "series_meta.parquet"))
    spark.createDataFrame([("x", 2010)], "country_code string, y2010 int").write.parquet(
        os.path.join(path, "debt_wide.parquet"))
    tables = read_raw_tables(spark, path)
    assert all(t == "string" for df in tables for _, t in df.dtypes)


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return Workspace.from_parquet(spark, os.path.join(data_dir, "sf0.001"))


def test_processing_run_round_trip(spark, sample, scratch):
    run = jobs.process_data_run(sample, os.path.join(scratch, "out"))
    counts = {r.output: r.rows for r in run.counts.collect()}
    panel_rows = sample.panel.count()
    assert counts["debt_cleaned_long"] == panel_rows == counts["debt_data"]
    assert counts["countries"] == sample.star.countries.count()
    assert counts["top_countries_total_external_debt_2022"] <= 20
    written = processed.read_processed_csv(spark, run.output_dir, "debt_cleaned_long", processed.SERVING_SCHEMA)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, sample.serving.collect()))
    profile = run.profile.collect()[0]
    assert profile.raw_columns == 69 and profile.cleaned_rows == panel_rows
    assert profile.generated_files[0] == "debt_cleaned_long.csv" and len(profile.generated_files) == 8
    with open(next(os.path.join(processed.profile_path(run.output_dir), f)
                   for f in os.listdir(processed.profile_path(run.output_dir)) if f.endswith(".json"))) as handle:
        assert len(handle.read().strip().splitlines()) == 1  # one JSON object


def test_bad_layout_fails_before_writing(spark, scratch):
    tables = RawTables(
        spark.createDataFrame([("a",)], "country_name string"),
        spark.createDataFrame([("a", "r")], "code string, region string"),
        spark.createDataFrame([("s",)], "code string"),
    )
    out = os.path.join(scratch, "never")
    with pytest.raises(ValueError):
        jobs.process_data_run(Workspace(tables), out)
    assert not os.path.exists(out)


def test_publish_star_replaces_tables_and_prunes_years(spark, sample, scratch):
    location = os.path.join(scratch, "warehouse")
    for _ in range(2):  # a second publish replaces, never appends
        published = jobs.publish(sample, database="debt_test", location=location)
    counts = {r.table_name: r.row_count for r in published.counts.collect()}
    assert counts["debt_data"] == sample.panel.count()
    assert counts["countries"] == sample.star.countries.count()
    checks = {r.check: r.violations for r in published.integrity.collect()}
    assert checks["pk_debt_data"] == 0 and checks["fk_country"] == 0
    fact = spark.table("debt_test.debt_data").filter(F.col("year") == 2022)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        fact.explain("formatted")
    plan = out.getvalue()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "= 2022)" in plan


def test_streaming_panel_resumes_without_loss_or_repeats(spark, sample, scratch):
    landing, output, checkpoint = (os.path.join(scratch, p) for p in ("landing", "panel", "checkpoint"))
    raw = sample.raw
    schema = ps.wide_schema(raw.data.columns)
    first, second = raw.data.randomSplit([1.0, 1.0], 3)

    def stream():
        return ps.streaming_panel(ps.read_wide_stream(spark, landing, schema, max_files_per_trigger=1),
                                  raw.country_meta, raw.series_meta)

    first.write.mode("append").parquet(landing)
    ps.catch_up(stream(), output, checkpoint)
    second.write.mode("append").parquet(landing)
    first.limit(5).write.mode("append").parquet(landing)  # copies arriving again add nothing
    ps.catch_up(stream(), output, checkpoint)
    ps.catch_up(stream(), output, checkpoint)  # nothing new: nothing appended
    got = ps.read_panel_table(spark, output)
    expected = sample.panel_rows
    assert sorted(map(tuple, got.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
