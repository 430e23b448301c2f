"""Recommended Spark settings for running the warehouse at scale.

The jobs work on any session; these settings make the plans they produce run well on a large
cluster. ``apply_recommended`` sets only what the session has not set itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Re-plan at runtime from measured sizes: broadcast only sides measured small, split
    # skewed join partitions (a hot product or order), and merge tiny shuffle partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Read splits that keep a task's input near the advisory shuffle size.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Keep ids and timestamps in UTC: raw timestamps carry no zone.
    "spark.sql.session.timeZone": "UTC",
    # Timestamps are written as plain microsecond values; zstd stores the 32-character hash
    # keys, which dominate the vault's width, in less space than the default codec.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    # Streams remember keys on disk, not in the executors' memory, and write only what changed.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended(spark: SparkSession, overrides: dict[str, str] | None = None) -> dict[str, str]:
    """Set each recommended setting the session leaves at its default; returns what was set."""
    wanted = {**RECOMMENDED, **(overrides or {})}
    explicit = {k for k, _ in spark.sparkContext.getConf().getAll()}
    applied = {}
    for key, value in wanted.items():
        if key not in explicit or key in (overrides or {}):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
