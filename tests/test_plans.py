"""Plan checks: built-in expressions only, pruned metadata scans, partial
top-k before shuffles, and no global window over panel-sized data."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from debtlens.operators import analytics as A
from debtlens.operators import summaries as P
from debtlens.operators.ids import exact_median, rank_by, running_counts
from debtlens.plans import queries
from debtlens.plans.workspace import Workspace


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def ws(spark, data_dir):
    return Workspace.from_parquet(spark, os.path.join(data_dir, "sf0.001"), materialise=False)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def test_no_python_in_the_cleaning_and_queries(ws):
    frames = [ws.panel_rows, P.headline_summary(ws.panel_rows), A.country_share(ws.star_rows),
              A.top_countries_per_indicator(ws.star_rows), A.cumulative_by_country(ws.star_rows)]
    for df in frames:
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_metadata_scans_read_only_kept_columns(ws):
    text = plan_text(ws.panel_rows)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    series = [s for s in schemas if "topic" in s]
    assert series and all("long_definition" not in s and "aggregation_method" not in s for s in series)
    countries = [s for s in schemas if "region" in s]
    assert countries and all("special_notes" not in s for s in countries)


def _nodes(text: str) -> list[tuple[int, str, str]]:
    """(number, name, details) of each node block of a formatted plan."""
    blocks = []
    for block in text.split("\n\n"):
        head = block.strip().splitlines()[0] if block.strip() else ""
        if head.startswith("(") and ")" in head:
            number, name = head[1:].split(")", 1)
            if number.strip().isdigit():
                blocks.append((int(number), name.strip(), block))
    return blocks


def test_filter_runs_before_the_deduplicating_shuffle(ws):
    nodes = _nodes(plan_text(ws.panel_rows))
    world_filter = min(n for n, name, block in nodes if name.startswith("Filter") and "WLD" in block)
    first_exchange = min(n for n, name, _ in nodes if name.startswith("Exchange"))
    assert world_filter < first_exchange


def test_per_group_top_k_is_limited_before_the_shuffle(ws):
    assert "WindowGroupLimit" in plan_text(A.top_countries_per_indicator(ws.star_rows))


def test_top_k_reports_use_take_ordered(ws):
    assert "TakeOrderedAndProject" in plan_text(A.highest_countries(ws.star_rows))
    assert "TakeOrderedAndProject" in plan_text(P.top_countries(ws.panel_rows))


def test_first_rows_per_key_need_no_sort_or_window(ws):
    for df in (ws.star_rows.countries, ws.star_rows.indicators, A.dominant_indicator(ws.star_rows),
               P.headline_summary(ws.panel_rows)):
        text = plan_text(df)
        assert "Window" not in text and "min_by" in text


def test_rank_has_no_unpartitioned_window(ws):
    text = plan_text(A.rank_countries(ws.star_rows))
    assert "rank(" not in text.lower().replace("debt_rank", "")


def test_counterpart_filter_reaches_the_parquet_reader(ws):
    pushed = [line for line in plan_text(ws.panel_rows).splitlines() if line.startswith("PushedFilters")]
    assert any("StringContains(counterpart_area_code,WLD)" in line for line in pushed)


SINGLE_READ = ("global_total", "value_stats", "record_count", "headline_slice", "country_leaders", "indicator_leaders", "region_breakdown",
               "period_change", "ranked_country_table", "region_table", "indicator_table", "top_countries", "global_trend")


@pytest.mark.parametrize("name", SINGLE_READ)
def test_queries_that_read_the_panel_once_store_nothing(spark, data_dir, monkeypatch, name):
    def refused(*_):
        raise AssertionError("stored an intermediate table")

    monkeypatch.setattr("debtlens.plans.workspace.scratch_dir", refused)
    text = plan_text(getattr(queries, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert sum("country_name" in line and "counterpart_area_code" in line for line in text.splitlines() if line.startswith("ReadSchema")) == 1


def test_stored_panel_is_columnar_pruned_and_deleted_after_use(spark, data_dir):
    with Workspace.from_parquet(spark, os.path.join(data_dir, "sf0.001")) as ws:
        count = ws.panel_rows.count()
        text = plan_text(A.total_by_country(ws.star_rows))
        scans = [line for line in text.splitlines() if line.startswith(("ReadSchema", "PartitionFilters"))]
        assert any("year" in line and "2022" in line for line in scans if line.startswith("PartitionFilters"))
        schemas = [line for line in scans if line.startswith("ReadSchema")]
        assert schemas and any("debt_value_usd" in line and "short_definition" not in line for line in schemas)
        folder = ws._folder
        assert count and os.path.isdir(folder)
    assert not os.path.exists(folder)


def test_ranks_and_medians_of_one_common_value_have_no_hot_task(spark):
    """Nine rows in ten share a value; the shuffles only see its count."""
    values = spark.range(20_000).selectExpr("id", "IF(id % 10 = 0, id, -5) AS v").repartition(4)
    counts = running_counts(values, "v", num_partitions=4)
    assert counts.count() == 2001 and counts.filter("__value = -5").first()["__n"] == 18_000
    assert exact_median(values, "v").first()[0] == -5
    text = plan_text(rank_by(values, "v", "r"))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
