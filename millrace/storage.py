"""File and directory utilities for any file system that Spark is configured to access."""

import tempfile
import uuid
from contextlib import closing
from itertools import islice

from pyspark.sql import SparkSession

from millrace.session import is_local


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, so it resolves the same for every reader."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path for ``path``, or None if its scheme is not ``file``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_single_file(spark: SparkSession, folder: str) -> str | None:
    """Return a file's path if it is the only non-hidden entry in ``folder``, otherwise None."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    visible = (
        entry
        for entry in entries
        if not entry.getPath().getName().startswith((".", "_"))
    )
    matches = list(islice(visible, 2))
    return (
        matches[0].getPath().toString()
        if len(matches) == 1 and matches[0].isFile()
        else None
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, parquet_file: str) -> int:
    """Return the number of row groups in a Parquet file, which limits its read parallelism."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    _, hadoop_path = _resolve_hadoop_path(spark, parquet_file)
    source = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(source)) as reader:
        return reader.getRowGroups().size()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and any missing parent directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def move_into_place(spark: SparkSession, draft: str, target: str) -> None:
    """Publish a staged directory atomically by renaming it. Never overwrites ``target``."""
    fs, source = _resolve_hadoop_path(spark, draft)
    _, destination = _resolve_hadoop_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(target)
    if not fs.rename(source, destination):
        raise OSError(f"could not rename {draft} to {target}")


def claim_folder(spark: SparkSession, folder: str, writer: str) -> str:
    """Record ``writer`` as the owner of ``folder`` unless it has one, and return the owner."""
    owners = children(spark, f"{folder}/_writer")
    if owners:
        return owners[0]
    make_folder(spark, f"{folder}/_writer/{writer}")
    return writer


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory that all executors can access, deleted on application exit."""
    folder = f"{_get_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    return _register_cleanup(spark, folder)


def _register_cleanup(spark: SparkSession, new_folder: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, new_folder)
    fs.deleteOnExit(hadoop_path)
    return new_folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    root = _register_cleanup(spark, f"file:{tempfile.mkdtemp(prefix='millrace-')}")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()
