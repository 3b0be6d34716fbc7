"""Loading the review inputs once per job.

:class:`ReviewInputs` reads the tables of one folder and derives, lazily,
the shared intermediate DataFrames (latest tests, enriched tests, the
reportable subset and the set pairing).  Jobs that feed many reports from
the same inputs call :meth:`ReviewInputs.materialise` first, which writes
the cleaned tests once to the job's work folder and reads them back, so
the raw uploads are scanned and de-duplicated a single time.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import prepare
from marketlens.sources.sinks import clustered
from marketlens.sources.tables import Tables, latest_rows, latest_tests, load_tables


class ReviewInputs:
    def __init__(self, spark: SparkSession, base_dir: str, tables: Tables | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.tables = tables or load_tables(spark, base_dir)
        self._tests: DataFrame | None = None

    @classmethod
    def from_frames(cls, spark: SparkSession, tables: Tables) -> "ReviewInputs":
        return cls(spark, "", tables)

    @property
    def tests(self) -> DataFrame:
        """Latest version of every test (one row per test_id)."""
        if self._tests is None:
            self._tests = latest_tests(self.tables.field_tests)
        return self._tests

    @cached_property
    def enriched(self) -> DataFrame:
        return prepare.enriched_tests(
            self.tests, self.tables.collection_sets, self.tables.carriers
        )

    @cached_property
    def reporting(self) -> DataFrame:
        return prepare.reporting(self.enriched)

    @cached_property
    def pairs(self) -> DataFrame:
        return prepare.previous_collection_set(
            self.tables.collection_sets, self.tables.comp_overrides
        )

    @cached_property
    def members(self) -> DataFrame:
        return prepare.review_members(self.pairs, self.tables.collection_sets)

    def materialise(self, work_dir: str) -> None:
        """Write the latest tests once, partitioned by set, and read them back.

        This cuts the lineage of every later report at the cleaned table, so
        a lost executor recomputes from the written files rather than from
        the raw uploads.
        """
        path = os.path.join(work_dir, "latest_tests")
        (
            clustered(latest_rows(self.tables.field_tests), ["collection_set_id"], "test_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")  # a rerun keeps no earlier test
            .partitionBy("collection_set_id")
            .parquet(path)
        )
        schema = self.tables.field_tests.schema
        self._tests = self.spark.read.schema(schema).parquet(path).select(*schema.names)
        for name in ("enriched", "reporting"):
            self.__dict__.pop(name, None)
