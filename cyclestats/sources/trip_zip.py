"""Trip exports read straight from zip archives."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestats.schemas import TRIP_SCHEMA
from cyclestats.sources.trip_csv import CSV_READ_OPTIONS

#: Characters of text that go to the parser at once.
BATCH_CHARS = 8 << 20
# What the CSV reader trims to tell whether a line is empty.
_BLANK = "".join(map(chr, range(33)))


def _data_lines(file: io.BufferedIOBase) -> Iterator[str]:
    """The lines after the header that aren't blank."""
    lines = (line for line in io.TextIOWrapper(file, "utf-8", "replace") if line.strip(_BLANK))
    next(lines, None)
    return (line.removesuffix("\n") for line in lines)


def _unzipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """file_name and line of every data line of the packed `*.csv` files, some at a time."""

    def batch(name: str, lines: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([name] * len(lines)), pa.array(lines, pa.string())], ["file_name", "line"])

    for archives in batches:
        for content in archives["content"]:
            with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
                for member in archive.infolist():
                    if member.is_dir() or not member.filename.endswith(".csv"):
                        continue
                    lines, size = [], 0
                    with archive.open(member) as file:
                        for line in _data_lines(file):
                            lines.append(line)
                            size += len(line)
                            if size > BATCH_CHARS:
                                yield batch(member.filename, lines)
                                lines, size = [], 0
                    if lines:
                        yield batch(member.filename, lines)


def read_zipped_trip_csv(spark: SparkSession, paths) -> DataFrame:
    """Read the `*.csv` files (case-sensitive) in zip archives, parsed as `read_trip_csv` does.

    ``paths`` is a path, a glob or a list of them; in folders, every `*.zip` file counts. Adds
    `file_name`, the file's path in its archive. Each archive is unpacked as a stream by one task,
    which holds its packed bytes (2 GB at most), so many archives are read at a time.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.zip")
        .load(paths)
        .select("content")
    )
    lines = archives.mapInArrow(_unzipped, "file_name string, line string")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA)
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "enforceSchema")}
    return lines.select("file_name", F.from_csv("line", schema, options).alias("trip")).select("file_name", "trip.*")
