"""Parquet tables with idempotent writes, so a restarted job never loses or duplicates rows.

Each table assumes a single writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from assaylake.errors import AssayLakeError, MissingInputError
from assaylake.operators.sizing import materialize
from assaylake.sources import files
from assaylake.sources.tables import create_local_dataframe

_TABLE_ENTRY_PATTERN = re.compile(r"([._]|part-|\w+=).*")


def replacing(
    df: DataFrame, path: str, overwrite_mode: str = "static"
) -> DataFrameWriter:
    """Return a Parquet writer that overwrites a table and marks it complete.

    Its options take precedence over the session config. Raises `AssayLakeError` if the folder
    contains anything other than table files and partitions.
    """
    for name in files.list_names(df.sparkSession, path):
        if not _TABLE_ENTRY_PATTERN.fullmatch(name):
            raise AssayLakeError(
                f"Not replacing {path}: {name} in it is no part of a table."
            )
    options = {
        "path": path,
        "partitionOverwriteMode": overwrite_mode,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.format("parquet").mode("overwrite").options(**options)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a table written with `replacing` has its `_SUCCESS` marker."""
    return files.exists(spark, f"{path}/_SUCCESS")


def read_complete_table(
    spark: SparkSession, path: str, schema: str, description: str
) -> DataFrame:
    """Read a table, raising `MissingInputError` if it is missing or partially written."""
    if not is_complete(spark, path):
        raise MissingInputError(
            f"Cannot find {description}, completely written, at {path}."
        )
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class BatchedTable:
    """A table with one partition per batch. Rewriting a batch overwrites its partition."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def write(self, batch_id: int | str, df: DataFrame) -> None:
        """Write the rows of one batch."""
        if not re.fullmatch(r"[\w-]+", str(batch_id), re.ASCII):
            raise ValueError(
                f"A batch name takes letters, digits, '_' and '-', not {batch_id!r}."
            )
        replacing(df, f"{self.path}/lot={batch_id}").partitionBy(
            *self.partition_by
        ).save()

    def batches(self) -> set[str]:
        """Return the IDs of all committed batches."""
        markers = files.glob_paths(self.spark, self.path, "lot=*/_SUCCESS")
        return {marker.split("/")[-2].removeprefix("lot=") for marker in markers}

    def read(self, batch_ids: Collection[str] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if not batch_ids:
            return create_local_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema}, lot string").option(
            "basePath", self.path
        )
        return reader.parquet(
            *[f"{self.path}/lot={batch_id}" for batch_id in batch_ids]
        ).drop("lot")


@dataclass(frozen=True)
class MergeOnReadTable:
    """A large table whose rows are occasionally superseded by a later batch.

    Existing data is never rewritten. Each batch stores its new rows, plus tombstones (the bigint
    `row_id` of each deleted row) that are applied on read, so write cost scales with batch size.
    """

    spark: SparkSession
    path: str
    schema: str
    row_id: str
    partition_by: Sequence[str] = ()

    @property
    def _rows(self) -> BatchedTable:
        return BatchedTable(
            self.spark, f"{self.path}/rows", self.schema, self.partition_by
        )

    @property
    def _retired(self) -> BatchedTable:
        return BatchedTable(self.spark, f"{self.path}/retired", f"{self.row_id} bigint")

    def write(self, batch_id: int, added: DataFrame, retired: DataFrame) -> None:
        """Write a batch. It becomes visible only once its tombstones (`retired`) are also written."""
        self._rows.write(batch_id, added)
        self._retired.write(batch_id, retired.select(self.row_id))

    def read(self, without: int | None = None) -> DataFrame:
        """Read the current rows. Use `without` to exclude a batch that may be a replay."""
        batch_ids = self._retired.batches() - {str(without)}
        return self._rows.read(batch_ids).join(
            self._retired.read(batch_ids), self.row_id, "left_anti"
        )


@dataclass(frozen=True)
class UpsertedTable:
    """A table with unique `keys`, where an upsert rewrites only the affected partitions.

    `partition` is a SQL expression that derives an integer from the keys. New partition contents
    are first staged next to the table, so an interrupted rewrite can be recovered.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition: str

    def read(self) -> DataFrame:
        """Read the current rows."""
        if not files.exists(self.spark, self.path):
            return create_local_dataframe(self.spark, self.schema)
        return self._scan(self.path).drop("part")

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows, replacing existing rows with the same keys."""
        if self._interrupted():
            self._publish_pending()
        if not files.exists(self.spark, self.path):
            self._publish(self._placed(df))
            return
        changes = materialize(self._placed(df)).frame
        affected_partitions = changes.agg(F.collect_set("part")).first()[0]
        existing = self._scan(self.path).filter(F.col("part").isin(affected_partitions))
        unchanged = existing.join(changes, list(self.keys), "left_anti")
        replacing(unchanged.unionByName(changes), f"{self.path}_pending/rows").save()
        self._mark(pending=True)
        self._publish_pending()

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("part", F.expr(self.partition).cast("int"))

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, part int").parquet(path)

    def _publish(self, df: DataFrame) -> None:
        rebalanced = df.hint("rebalance", "part")
        replacing(rebalanced, self.path, "dynamic").partitionBy("part").save()

    def _publish_pending(self) -> None:
        self._publish(self._scan(f"{self.path}_pending/rows"))
        self._mark(pending=False)

    def _interrupted(self) -> bool:
        return files.read_json(
            self.spark, f"{self.path}_pending/unpublished.json", False
        )

    def _mark(self, pending: bool) -> None:
        files.write_json(self.spark, f"{self.path}_pending/unpublished.json", pending)
