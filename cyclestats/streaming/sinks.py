"""Sinks for streaming results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestats.sources.files import finished_folders

#: Batches after which the latest rows of all keys are written as one snapshot.
SNAPSHOT_EVERY = 50


def upsert_writer(path: str, keys: list[str], snapshot_every: int = SNAPSHOT_EVERY):
    """A ``foreachBatch`` function writing each batch's changed rows to ``path/batch=N``.

    Overwriting by batch id makes a replayed batch (after a failure or restart) write the
    same folder again, so the sink holds every batch exactly once. Every ``snapshot_every``
    batches, the current rows go to ``path/snapshot=N``, so readers need only that snapshot
    and the batches after it. Older folders stay; nothing reads them any more.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            current = read_upserts(batch.sparkSession, path, keys, before=batch_id)
            current.write.mode("overwrite").parquet(f"{path}/snapshot={batch_id}")

    return write


def read_upserts(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The current value of every key: its row from the latest batch that changed it.

    Starts from the latest snapshot, or the latest one older than the batch ``before``. Raises
    ``FileNotFoundError`` when no batch has been written yet.
    """
    snapshots = [n for n in finished_folders(spark, path, "snapshot=") if before is None or n < before]
    last = max(snapshots, default=-1)
    batches = [n for n in finished_folders(spark, path, "batch=") if n > last]
    if not batches and last < 0:
        raise FileNotFoundError(f"no streaming batch has been written to {path} yet")
    folders = [f"{path}/batch={n}" for n in batches] + ([f"{path}/snapshot={last}"] if last >= 0 else [])
    rows = spark.read.parquet(*folders)
    folder = F.regexp_extract("_metadata.file_path", r"/(batch|snapshot)(?:=|%3D)(\d+)/[^/]*$", 2)
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), folder.cast("long")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
