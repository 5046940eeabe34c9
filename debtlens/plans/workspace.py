"""A workspace binds the raw inputs of one export to the derived tables.

Each derived table is a DataFrame built once per workspace. Most queries read
the panel in more than one branch (the fact and a dimension, a total and its
rows), and each branch would scan and deduplicate the whole export again. So
with ``materialise=True``, the default, the unnumbered panel is written once,
as Parquet partitioned by year: readers skip the columns and years that they
don't need. The table is deleted by :meth:`Workspace.close`, at the end of a
``with`` block, or with the session. ``persist()`` keeps the numbered panel in
memory for repeated use (a dashboard session).
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from debtlens.config import DEFAULT_CONFIG, PanelConfig
from debtlens.operators import clean, star
from debtlens.session import remove_scratch, scratch_dir
from debtlens.sources.raw import RawTables, read_raw_tables


class Workspace:
    """Raw inputs plus the cleaned panel and the star derived from them."""

    def __init__(self, raw: RawTables, config: PanelConfig = DEFAULT_CONFIG, materialise: bool = True):
        self.raw = raw
        self.config = config
        self.materialise = materialise
        self._folder: str | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, directory: str, config: PanelConfig = DEFAULT_CONFIG,
                     materialise: bool = True) -> "Workspace":
        return cls(read_raw_tables(spark, directory), config, materialise)

    @property
    def spark(self) -> SparkSession:
        return self.raw.data.sparkSession

    @cached_property
    def inputs(self) -> RawTables:
        """Headers snake-cased and cells trimmed."""
        return clean.normalise_inputs(self.raw)

    @cached_property
    def likely_inputs(self) -> RawTables:
        """:attr:`inputs` with the rows of the wanted counterpart and few others; the Parquet reader skips the rest."""
        return clean.normalise_inputs(self.raw._replace(data=clean.likely_counterpart(self.raw.data, self.config)))

    @cached_property
    def layout(self) -> clean.Layout:
        return clean.resolve_layout(self.inputs.data, self.config)

    @cached_property
    def panel_rows(self) -> DataFrame:
        """The panel without ids (cheaper when ids are not needed); written as
        a columnar table on first use when the workspace materialises."""
        self.layout
        rows = clean.panel_rows(self.likely_inputs, self.config)
        if not self.materialise:
            return rows
        self._folder = scratch_dir(self.spark, "panel")
        path = f"{self._folder}/panel.parquet"
        rows.write.partitionBy("year").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    @cached_property
    def panel(self) -> DataFrame:
        return clean.number_panel(self.panel_rows)

    @cached_property
    def star(self) -> star.Star:
        """The published star: numbered fact."""
        return star.build_star(self.panel)

    @cached_property
    def star_rows(self) -> star.Star:
        """The same star with an unnumbered fact (``panel_order`` instead of
        ``debt_id``), for queries that never show the id."""
        return star.build_star(self.panel_rows)

    @cached_property
    def serving(self) -> DataFrame:
        return star.serving_table(self.panel)

    def close(self) -> None:
        """Delete the stored panel; results that still read it must be used before."""
        if self._folder:
            remove_scratch(self.spark, self._folder)
            self._folder = None

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def persist(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> "Workspace":
        """Keep the numbered panel after its first computation."""
        self.panel.persist(level)
        return self
