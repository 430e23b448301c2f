"""Helpers shared by the text operators: reading, row keys, label folds and stored frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketvault.plans.store import workspace_root

#: Stands for a missing doc_id while ids are compared: below every real id, as NULL sorts first.
NO_ID = -(2**63)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def small_batches(documents: DataFrame) -> DataFrame:
    """``documents``, to be sent to Python a few megabytes at a time: ten thousand long texts at once
    would outgrow a worker. A limit that the session sets itself stays."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if documents.sparkSession.conf.get(limit, None) is None:
        documents.sparkSession.conf.set(limit, "8m")
    return documents


def id_key(column: str = "doc_id") -> Column:
    """``column`` as a never-null long; see ``id_value`` for the way back."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def id_value(column: str) -> Column:
    return F.nullif(F.col(column), F.lit(NO_ID))


def label_fold(modulus: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % F.lit(modulus)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a lost executor
    costs no recomputation of what came before."""
    workspace_root(df.sparkSession)
    return df.checkpoint()


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, modulus: int, held_out: int, max_rows: int
) -> DataFrame:
    """Texts of at most ``max_rows`` labelled documents outside the held-out fold.

    The rows with the smallest hash of their id are taken, so the sample is the same in every
    run. Rows without an id or a label, and ids labelled twice, are left out. Columns: text,
    label (int). Only the bounded list of ids is broadcast.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & (label_fold(modulus) != held_out))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.count(F.lit(1)).alias("times"))
        .where(F.col("label").isNotNull() & (F.col("times") == 1))
        .orderBy(F.xxhash64(F.col("doc_id")), "doc_id")
        .limit(max_rows)
        .select("doc_id", "label")
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def keep_rows(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``documents`` named by ``chosen`` (``row_id``, ``row_hash``), each once.

    ``row_id`` is ``id_key()`` and ``row_hash`` is ``text_hash()`` of the row. Rows that repeat
    both are one document delivered twice: one of them stays.
    """
    packed = documents.select(
        id_key().alias("row_id"), text_hash().alias("row_hash"), F.struct(*documents.columns).alias("row")
    )
    return (
        packed.join(chosen.select("row_id", "row_hash"), ["row_id", "row_hash"])
        .dropDuplicates(["row_id", "row_hash"])
        .select("row.*")
    )


def text_hash() -> Column:
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df``, to be broadcast in a join if it is counted to have at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
