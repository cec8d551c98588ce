"""Parallel writes to a single text file on a mount shared by all executors."""

import shutil
import uuid
from codecs import BOM_UTF8
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrameWriter, SparkSession

from millrace import storage


def write_single_file(
    spark: SparkSession, writer: DataFrameWriter, output_dir: Path, header: bool
) -> None:
    """Write one part file per task, then concatenate them into one file in a new ``output_dir``.

    Output is staged in a sibling directory, so ``output_dir`` appears only once it is complete.
    """
    staging_dir = output_dir.with_name(f"_draft-{uuid.uuid4().hex}")
    staging_dir.mkdir(parents=True)
    try:
        result_dir = staging_dir / "parts"
        writer.save(f"file:{result_dir}")
        parts = sorted(result_dir.glob("part-*"))
        if len(parts) > 1:
            result_dir = staging_dir / "joined"
            result_dir.mkdir()
            _concat_parts(spark, parts, result_dir / parts[0].name, header)
            (result_dir / "_SUCCESS").touch()
        storage.move_into_place(spark, f"file:{result_dir}", f"file:{output_dir}")
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)


def _concat_parts(
    spark: SparkSession, parts: list[Path], output_file: Path, header: bool
) -> None:
    """Copy each part to its own byte range of ``output_file``, so task retries are idempotent."""

    def copy_part(copy_task: tuple[Path, int, int]) -> None:
        part, skip, offset = copy_task
        with part.open("rb") as source, output_file.open("r+b") as target:
            source.seek(skip)
            target.seek(offset)
            shutil.copyfileobj(source, target)

    nonempty_parts = [part for part in parts if part.stat().st_size]
    skips = [
        _preamble_length(part, header) if i else 0
        for i, part in enumerate(nonempty_parts)
    ]
    sizes = (part.stat().st_size - skip for part, skip in zip(nonempty_parts, skips))
    *offsets, total_bytes = accumulate(sizes, initial=0)
    with output_file.open("xb") as target:
        target.truncate(total_bytes)
    if copy_tasks := list(zip(nonempty_parts, skips, offsets)):
        spark.sparkContext.parallelize(copy_tasks, len(copy_tasks)).foreach(copy_part)


def _preamble_length(part: Path, header: bool) -> int:
    """Return the byte length of the header or guard BOM, which is only valid at a file's start."""
    with part.open("rb") as source:
        if not header:
            return (
                len(BOM_UTF8) if source.read(2 * len(BOM_UTF8)) == 2 * BOM_UTF8 else 0
            )
        quote_count = 0
        for line in source:
            quote_count += line.count(b'"')
            if quote_count % 2 == 0:
                break
        return source.tell()
