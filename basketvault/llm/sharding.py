"""Shards of near-equal size by vector bin packing.

Copies of one text form a group. Groups that weigh anything in a shard are placed one by one, the
others in lots dealt by text hash; only a group that no shard can hold is split. Each group or
lot is a vector of its shares of all bytes, tokens and rows, and goes, largest first, to the shard
where the dot product with the residual capacity is highest. The number of vectors depends on the
number of shards, not on the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketvault.llm.common import id_key, stored, text_hash
from basketvault.llm.mixing import words_of

#: Added to the bytes of a text: the cost of storing any row.
ROW_BYTES = 16
#: A group is placed alone from this part of a shard. One larger than a shard is split into parts of
#: SPLIT_PART of one.
ALONE_PART, SPLIT_PART = 1 / 500, 1 / 20
#: Lots for each doubling of the row size. Their widths span a factor of LOT_SPAN, so the last
#: ones placed are fine enough to even out what the large ones left.
LOTS, LOT_SPAN = 512, 1000
#: Weight of bytes, tokens and rows in the dot product: sizes are to end up nearest to equal.
WEIGHTS = (4.0, 1.0, 1.0)
#: Rows that one task numbers within a shard.
SLOT_ROWS = 100_000


def _measures() -> list[Column]:
    return [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]


def _units(rows: DataFrame, totals: tuple[int, int, int], shards: int) -> DataFrame:
    """``rows`` with the ``unit`` in which they are placed: a group, a part of one, or a lot."""
    share = F.greatest(*(F.col(c) / F.lit(max(t, 1)) for c, t in zip(("bytes", "tokens", "rows"), totals, strict=True)))
    parts = F.when(F.col("share") > 1, F.ceil(F.col("share") / SPLIT_PART)).otherwise(1)
    alone = (
        rows.groupBy("row_hash")
        .agg(*_measures())
        .withColumn("share", share * shards)
        .where(F.col("share") >= ALONE_PART)
        .select(F.col("row_hash").alias("group"), parts.cast("int").alias("parts"))
    )
    # At most 3 * shards / ALONE_PART groups can reach that part in one of three measures.
    part = F.pmod(F.xxhash64("row_id"), F.col("parts"))
    draw = F.shiftrightunsigned(F.xxhash64("row_hash", F.lit("lot")), 11) / F.lit(float(1 << 53))
    lot = F.floor(F.log(1 + draw * (LOT_SPAN - 1)) / F.log(F.lit(float(LOT_SPAN))) * LOTS)
    in_lot = F.xxhash64(F.lit("lot"), F.floor(F.log2(F.col("size").cast("double"))), lot)
    unit = F.when(F.col("parts").isNull(), in_lot).otherwise(F.xxhash64("row_hash", part))
    return rows.join(F.broadcast(alone), F.col("row_hash") == F.col("group"), "left").withColumn("unit", unit).drop("group", "parts")


def pack(vectors: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each vector of shares; every shard's capacity is an equal part of the total."""
    weighted = vectors * np.array(WEIGHTS)
    residual = np.tile(vectors.sum(0) / shards, (shards, 1))
    placed = np.empty(len(vectors), np.int64)
    for at in np.argsort(-weighted.max(1), kind="stable"):
        placed[at] = shard = np.argmax(residual @ weighted[at])
        residual[shard] -= vectors[at]
    return placed


def shard(documents: DataFrame, shards: int) -> DataFrame:
    """One row per row of ``documents``: row_id, size, text_crc32, shard, slot.

    size is the text's UTF-8 bytes (null: none) plus ROW_BYTES. Slots number each shard's rows
    from 0 without gaps. Repeated rows are placed like any others; a missing id
    sorts first. Texts that agree in a 64-bit hash count as one group.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        documents.select(
            id_key().alias("row_id"),
            text_hash().alias("row_hash"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            words_of().cast("long").alias("tokens"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        )
    )
    totals = tuple(rows.agg(*_measures()).first())
    units = _units(rows, tuple(t or 0 for t in totals), shards)
    measured = units.groupBy("unit").agg(*_measures()).orderBy("unit").toPandas()
    shares = measured[["bytes", "tokens", "rows"]].to_numpy(float) / np.maximum([t or 0 for t in totals], 1)
    measured["shard"] = pack(shares, shards)
    placing = rows.sparkSession.createDataFrame(measured[["unit", "shard"]], "unit long, shard int")
    return _numbered(units.join(F.broadcast(placing), "unit").drop("unit"), totals[2])


def _numbered(placed: DataFrame, rows: int) -> DataFrame:
    """``placed`` with slots: parts dealt by id are numbered apart and moved up by those before."""
    parts = max(1, rows // SLOT_ROWS)
    dealt = placed.withColumn("part", F.pmod(F.xxhash64("row_id"), F.lit(parts)))
    counts = dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row_id", "row_hash")) - 1
    offsets = counts.select("shard", "part", before.alias("before"))
    return dealt.withColumn("own", own).join(offsets, ["shard", "part"]).withColumn("slot", F.col("before") + F.col("own"))
