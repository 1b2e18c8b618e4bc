"""Continuous upsert of landed rows into a keyed table.

Landed files are read as a file stream; each micro-batch is merged into
the target with ``foreachBatch``. The merge keeps, per key, the row with
the greatest ``_load_id`` - whatever the arrival order, and never
dropping a row for lateness (no watermark: a late load must still win
over an older one).

Target layout under ``target``::

    data/batch=<id>/part=<p>/   rows of partition p as of batch <id>
    manifest/batch=<id>/        the partitions batch <id> rewrote

A batch rewrites only the partitions it touches (hash buckets of the key,
or calendar months), writes them under its own batch folder and commits
by writing its manifest last. A retried batch recomputes the same folder
from the same committed state, so it changes nothing; the streaming
checkpoint makes a restarted query resume after the last committed batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylake.operators.keys import latest_per_key
from staylake.sources.tables import read_if_present


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single landed file becomes a
    one-file glob, a landing folder stays as it is."""
    local = path.removeprefix("file:")
    if "://" not in path and os.path.isfile(local):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def hash_part(keys: list[str], buckets: int) -> Column:
    """Hash bucket of a (possibly composite, possibly null) key."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def committed_manifest(spark: SparkSession, target: str, before_batch: int | None = None) -> DataFrame | None:
    m = read_if_present(spark, f"{target}/manifest")
    if m is None:
        return None
    if before_batch is not None:
        m = m.filter(F.col("batch") < before_batch)
    return latest_per_key(m, ["part"], [F.col("batch").desc()])


def read_partitions(spark: SparkSession, target: str, schema: StructType,
                    manifest: DataFrame | None, parts: list | None = None) -> DataFrame:
    """Current rows of the target (optionally only some partitions)."""
    empty = spark.createDataFrame([], schema)
    if manifest is None:
        return empty
    if parts is not None:
        manifest = manifest.filter(F.col("part").isin(parts))
    # one row per partition: bounded by the partition count, not the data
    entries = manifest.select("part", "batch").collect()
    paths = [f"{target}/data/batch={r['batch']}/part={r['part']}" for r in entries]
    if not paths:
        return empty
    return spark.read.schema(schema).parquet(*paths)


def read_current(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The upserted table as of the last committed batch."""
    return read_partitions(spark, target, schema, committed_manifest(spark, target))


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str, keys: list[str],
                part: Column, schema: StructType) -> None:
    """Merge one micro-batch into the target, rewriting only touched partitions."""
    b = batch.withColumn("part", part)
    b = latest_per_key(b, keys, [F.col("_load_id").desc()]).cache()
    # partitions touched by this batch: at most the partition count
    touched = [r["part"] for r in b.select("part").distinct().collect()]
    if touched:
        current = read_partitions(spark, target, schema, committed_manifest(spark, target, batch_id), touched)
        current = current.withColumn("part", part)
        merged = latest_per_key(current.unionByName(b.select(current.columns)), keys,
                                [F.col("_load_id").desc()])
        # Spark cuts large parts into several tasks and joins small ones.
        (merged.hint("rebalance", "part").write.mode("overwrite").partitionBy("part")
         .parquet(f"{target}/data/batch={batch_id}"))
        manifest = spark.createDataFrame([(p,) for p in touched], "part " + _part_type(b)) \
            .withColumn("batch", F.lit(batch_id))
        manifest.write.mode("overwrite").parquet(f"{target}/manifest/batch={batch_id}")
    b.unpersist()


def _part_type(df: DataFrame) -> str:
    return df.schema["part"].dataType.simpleString()


def stream_upsert(spark: SparkSession, source: str, source_schema: StructType,
                  project: Callable[[DataFrame], DataFrame], keys: list[str],
                  part: Callable[[], Column], target: str, checkpoint: str,
                  max_files_per_trigger: int | None = None):
    """Start a stream that upserts landed rows of ``source`` into ``target``.

    ``project`` shapes landed rows into target rows (it must keep the key
    columns and ``_load_id``); ``part`` gives each row's target partition.
    Runs with ``availableNow``: processes everything landed, then stops.
    Returns the started query.
    """
    reader = spark.readStream.schema(source_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = project(reader.parquet(stream_path(source)))
    schema = stream.schema

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, batch_id, target, keys, part(), schema)

    return (stream.writeStream.foreachBatch(each_batch).trigger(availableNow=True)
            .option("checkpointLocation", checkpoint).start())
