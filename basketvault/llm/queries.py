"""The text operators over a stored corpus: each query takes a session and the folder of tables.

Every query reads all documents and returns one row for each. Results are given as digests where
they would repeat the corpus; the operators themselves return texts, ids and spans.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketvault.llm import (
    bpe,
    centroid_trees,
    exact_dedup,
    fill_in_middle,
    mixing,
    pii,
    quality,
    reply_trees,
    secrets,
    sharding,
    simhash,
    spotsigs,
    toxicity,
)
from basketvault.llm.common import id_value, label_fold, read_table, stored

#: Scores from here on count as the label.
THRESHOLD = 0.7
SHARDS = 40


def _scored(scored: DataFrame, modulus: int, held_out: int) -> DataFrame:
    return scored.select(
        "doc_id",
        (label_fold(modulus) == held_out).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is; labels of one fold in three are left for testing."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return _scored(toxicity.score(documents, read_table(spark, folder, "labels"), 3, 1), 3, 1)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash of 3-word shingles and the smallest id of its near copies."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each, among those with the same text."""
    return exact_dedup.duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document, with shards of near-equal bytes."""
    return sharding.shard(read_table(spark, folder, "documents"), SHARDS).select(
        id_value("row_id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    sized = mixing.sized_rows(read_table(spark, folder, "documents"))
    return mixing.take(sized, mixing.sampling_plan(sized)).select(
        id_value("row_id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is; labels of one fold in four are left for testing."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return _scored(quality.score(documents, read_table(spark, folder, "labels"), 4, 2), 4, 2)


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    vocabulary = bpe.read_vocabulary(vocabulary_path())
    decoded = bpe.decoder(vocabulary)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            columns = {
                "doc_id": batch.column("row").field("doc_id"),
                "n_tokens": lists.value_lengths().cast(pa.int64()),
                "ids_sha256": [_sha256(ids.values.to_numpy().astype("<u4").tobytes()) for ids in lists],
                "decoded_sha256": [_sha256(text.encode()) for text in decoded(lists)],
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return bpe.encode_into(read_table(spark, folder, "documents"), vocabulary, ["doc_id"], digests, schema)


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _base_columns(base: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Counts of the base spans by kind, and their digest."""
    counts = [F.size(_of_kinds(base, kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return [*counts, F.sha2(secrets.written(base).cast("binary"), 256).alias("base_sha256")]


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: spans of the base rules as counts and digest, and all spans."""
    kinds = tuple(rule.kind for rule in secrets.BASE_RULES)
    spans = F.col("spans")
    return secrets.find(read_table(spark, folder, "documents")).select(
        "doc_id", *_base_columns(_of_kinds(spans, *kinds), kinds), secrets.written(spans).alias("spans")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: the rules' spans as counts and digest, and all spans."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    spans = F.col("spans")
    base = F.filter(spans, lambda span: ~span["learnt"])
    return pii.find(documents, pii.train(documents)).select(
        "doc_id", *_base_columns(base, pii.KINDS), secrets.written(spans).alias("spans")
    )


def spot_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, that of an edited copy, and how alike they and the next
    document's are."""
    return spotsigs.compare_edited(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        spotsigs.fingerprint("signatures").alias("fingerprint"),
        spotsigs.fingerprint("edited_signatures").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Each conversation of ``rows`` (conv_id, turn, role, text) in the chat template, reported by what is
    read back from it: its turns, and the texts under the loss mask."""
    messages = reply_trees.thread(rows, "conv_id", ["turn"])
    written = reply_trees.conversations(messages)
    read = reply_trees.read_back()("conversation", "loss")
    turns = F.transform("read.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.array_join("read.learnt", "")
    return written.withColumn("read", read).select(
        F.col("root_id.conv_id").alias("conv_id"),
        F.size("read.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"),
        F.length("conversation").cast("long").alias("formatted_chars"),
    )


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for each vector after three rounds, with its squared distance and the
    sums of these over its cluster and over all."""
    assigned, centroids = centroid_trees.cluster(read_table(spark, folder, "embeddings"), k=16, rounds=3)
    assigned = stored(assigned)
    # One row for each centroid.
    sums = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = [
        (i, sums[i], sum(sums.values()), _sha256(",".join(map(str, centroid)).encode()))
        for i, centroid in enumerate(centroids.tolist())
        if i in sums
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return assigned.join(F.broadcast(spark.createDataFrame(clusters, schema)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def middles(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fill-in-the-middle form, with digests of the arranged text and of the text restored from it."""
    arranged = fill_in_middle.arrange(read_table(spark, folder, "documents"))
    output = arranged.withColumn("output", fill_in_middle.written(F.col("text"), F.col("pieces")))

    def chars(part: str) -> Column:
        """Length of the piece after the sentinel of ``part``; null where there is none."""
        places = {name: order.index(part) for name, order in fill_in_middle.ORDERS.items()}
        return F.coalesce(*[F.when(F.col("form") == name, F.col("pieces")[at]["length"]) for name, at in places.items()])

    return output.select(
        "doc_id",
        F.col("lines").alias("n"),
        "form",
        chars("prefix").cast("long").alias("prefix_chars"),
        chars("middle").cast("long").alias("middle_chars"),
        fill_in_middle.digest("text", "pieces").alias("output_sha256"),
        fill_in_middle.digest("output", fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
