"""Idempotent sinks that write each micro-batch exactly once.

After a failure, Spark replays the incomplete batch, and no transaction spans multiple sinks.
Each sink therefore commits batches atomically and skips any batch it has already committed.
"""

import uuid
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace import storage
from millrace.formats import table_options
from millrace.schemas import LONG, extend_schema
from millrace.sinks.files import append, export
from millrace.sources.files import read_back
from millrace.sources.records import from_records

DELTA = "delta"


class Batch(NamedTuple):
    """A batch identifier. A new checkpoint restarts numbering and counts as a new ``writer``."""

    writer: str
    number: int


class Sink(Protocol):
    """Interface for sinks that write the ``schema`` columns of each batch."""

    schema: StructType

    def write(self, rows: DataFrame, batch: Batch) -> None:
        """Write the batch unless it is already committed."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the combined result of all committed batches."""


class WriterConflictError(RuntimeError):
    """Raised when a folder belongs to another writer, whose batch ids are unrelated."""


def ensure_folder_ownership(spark: SparkSession, path: str, writer_id: str) -> None:
    """Claim ``path`` for ``writer_id`` to prevent batch id collisions between writers."""
    if storage.claim_folder(spark, path, writer_id) != writer_id:
        raise WriterConflictError(
            f"{path} was written under another checkpoint; use that one or a new folder"
        )


def commit_folder(
    rows: DataFrame,
    parent_dir: str,
    name: str,
    file_format: str = "parquet",
    **metadata: int,
) -> None:
    """Write to a hidden staging folder, then commit by renaming it to ``parent_dir/name``.

    ``metadata`` is committed together with the rows, as ``key=value`` folders under ``_notes``.
    """
    staging_dir = f"{parent_dir}/_drafts/{uuid.uuid4().hex}"
    export(rows, staging_dir, file_format, files=None)
    for key, value in metadata.items():
        storage.make_folder(rows.sparkSession, f"{staging_dir}/_notes/{key}={value}")
    storage.move_into_place(rows.sparkSession, staging_dir, f"{parent_dir}/{name}")


def list_partition_numbers(
    spark: SparkSession, parent_dir: str, partition_key: str
) -> list[int]:
    """Return the values N of the ``parent_dir/partition_key=N`` folders in ascending order."""
    name_parts = (name.partition("=") for name in storage.children(spark, parent_dir))
    return sorted(int(value) for key, _, value in name_parts if key == partition_key)


@dataclass(frozen=True)
class BatchFolder:
    """A file sink with one ``batch_id=N`` partition per batch, readable by any Spark reader."""

    path: str
    schema: StructType
    file_format: str = "parquet"

    def holds(self, spark: SparkSession, batch: Batch) -> bool:
        """Return whether the batch is committed. Raise if another writer owns the folder."""
        ensure_folder_ownership(spark, self.path, batch.writer)
        return storage.exists(spark, f"{self.path}/batch_id={batch.number}")

    def write(self, rows: DataFrame, batch: Batch) -> None:
        """Write the batch unless it is already committed."""
        if not self.holds(rows.sparkSession, batch):
            output_df = rows.select(*self.schema.names)
            commit_folder(
                output_df, self.path, f"batch_id={batch.number}", self.file_format
            )

    def numbers(self, spark: SparkSession) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return list_partition_numbers(spark, self.path, "batch_id")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed rows."""
        return self.read_with_batch_id(spark).drop("batch_id")

    def read_with_batch_id(self, spark: SparkSession) -> DataFrame:
        """Read all committed rows, including the ``batch_id`` partition column."""
        schema = extend_schema(self.schema, batch_id=LONG)
        if not storage.exists(spark, self.path):
            return from_records(spark, [], schema)
        return read_back(spark, self.path, self.file_format, schema)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read one batch. An id of -1 (before the first batch) returns an empty DataFrame."""
        if batch_id < 0:
            return from_records(spark, [], self.schema)
        return read_back(
            spark, f"{self.path}/batch_id={batch_id}", self.file_format, self.schema
        )

    def read_last(self, spark: SparkSession) -> DataFrame:
        """Read the latest committed batch."""
        return self.read_batch(spark, max(self.numbers(spark), default=-1))


@dataclass(frozen=True)
class DeltaTable:
    """A path-based Delta Lake table sink. Requires the delta-spark package."""

    path: str
    schema: StructType

    def write(self, rows: DataFrame, batch: Batch) -> None:
        """Append the batch idempotently; Delta skips transactions it has already committed."""
        append(
            rows.select(*self.schema.names),
            self.path,
            DELTA,
            **_delta_txn_options(batch),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current version of the table."""
        return spark.read.format(DELTA).load(self.path)


@dataclass(frozen=True)
class CatalogTable:
    """An external table at ``path``, registered in the catalog on the first write.

    For non-Delta formats, each batch is a partition, registered after its files are committed.
    """

    name: str
    path: str
    schema: StructType
    file_format: str = "parquet"

    def write(self, rows: DataFrame, batch: Batch) -> None:
        """Write the batch unless it is already committed."""
        spark = rows.sparkSession
        location = storage.qualify_path(spark, self.path)
        create_path_sink(location, self.schema, self.file_format).write(rows, batch)
        if not spark.catalog.tableExists(self.name):
            self._register(spark, location)
        elif self.file_format != DELTA:
            partition_spec = f"PARTITION (batch_id = {batch.number})"
            spark.sql(
                f"ALTER TABLE IDENTIFIER(?) ADD IF NOT EXISTS {partition_spec}",
                args=[self.name],
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table through the catalog, or return an empty DataFrame if it does not exist."""
        if not spark.catalog.tableExists(self.name):
            return from_records(spark, [], self.schema)
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name).select(*self.schema.names)

    def _register(self, spark: SparkSession, location: str) -> None:
        """Create the catalog table over the existing batches at ``location``."""
        if self.file_format == DELTA:
            spark.catalog.createTable(self.name, location, DELTA)
            return
        options = {**table_options(self.file_format), "path": location}
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({self.schema.toDDL()}) USING {self.file_format}"
            f" OPTIONS ({', '.join(f'{key} :{key}' for key in options)})"
            " PARTITIONED BY (batch_id BIGINT)",
            args={"name": self.name, **options},
        )
        spark.catalog.recoverPartitions(self.name)


def create_path_sink(path: str, schema: StructType, table_format: str) -> Sink:
    """Return a ``DeltaTable`` for ``delta``, or a ``BatchFolder`` for any other format."""
    if table_format == DELTA:
        return DeltaTable(path, schema)
    return BatchFolder(path, schema, table_format)


def _delta_txn_options(batch: Batch) -> dict[str, str]:
    return {"txnAppId": batch.writer, "txnVersion": str(batch.number)}
