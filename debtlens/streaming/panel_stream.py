"""The cleaned panel built continuously while the wide export arrives as files.

New files of the wide export land in a folder; each micro-batch is trimmed,
filtered to world-counterpart rows of relevant series, deduplicated against
every row seen before (streaming ``dropDuplicates`` keeps the kept rows in the
state store, so an exact copy arriving in any later batch adds nothing),
unpivoted, joined to the static metadata and appended to a Parquet panel
table. Progress lives in the checkpoint folder: a stopped query resumes
where it left off, and the file sink commits each batch exactly once.

Filtering before deduplication is exact (the filter is a function of the row)
and keeps the state small: only relevant world rows are remembered. The
panel rows carry no ``debt_id``; numbering needs the whole table and is done
by the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from debtlens.config import DEFAULT_CONFIG, PanelConfig
from debtlens.operators import clean
from debtlens.sources.raw import RawTables


def wide_schema(columns: list[str]) -> StructType:
    """All-string schema of a wide export with the given header."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_wide_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The wide export as a stream of files landing in ``landing_dir``."""
    reader = spark.readStream.schema(schema).format(file_format)
    if file_format == "csv":
        reader = reader.option("header", "true").option("escape", '"').option("encoding", "iso-8859-1")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def streaming_panel(
    wide: DataFrame,
    country_meta: DataFrame,
    series_meta: DataFrame,
    config: PanelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The panel rows (without ``debt_id``) of a streaming wide export joined
    to static metadata."""
    inputs = clean.normalise_inputs(RawTables(wide, country_meta, series_meta))
    clean.resolve_layout(inputs.data, config)
    kept = inputs.data.filter(clean.keep_predicate(config)).dropDuplicates()
    return clean.panel_rows(inputs, config, wide=kept)


def start_panel_stream(
    panel: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append the streaming panel to a Parquet table; with ``available_now``
    the query processes what has arrived and stops."""
    writer = (
        panel.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(output_dir)


def catch_up(panel: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Process every file that has landed so far, then stop."""
    query = start_panel_stream(panel, output_dir, checkpoint_dir, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_panel_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The appended panel table as a batch DataFrame."""
    return spark.read.parquet(output_dir)
