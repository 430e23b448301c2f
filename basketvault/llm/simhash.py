"""Near-duplicate documents by SimHash, joined on a grid of per-segment bit counts.

A 64-bit fingerprint is embedded as the number of set bits in each of its segments. The Manhattan
distance of two embeddings never exceeds the Hamming distance of the fingerprints, so a link
changes at most ``max_bits`` counts. The segments are dealt into ``2 * max_bits`` bands: whatever
a link changes, at least half of the bands keep all their counts. A grid cell is one choice of
half the bands with their counts; fingerprints that share a cell are compared by Manhattan
distance, then bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketvault.llm.common import id_key, id_value, keep_rows, small_batches, stored, text_hash
from basketvault.llm.components import components

SEGMENT_BITS = 2
#: Most fingerprints of a cell that one task compares at a time.
CELL_ROWS = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of one text: bit i is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()  # of bytes: lower-cases A-Z, splits at ASCII white space
    if not words:
        return 0
    # A shingle is a slice of the words joined by one space each.
    joined = b" ".join(words)
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begin = np.concatenate([[0], end[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    ones, total = np.zeros(64, np.int64), len(words) - width + 1
    for at in range(0, total, 1 << 16):
        stop = min(at + (1 << 16), total)
        cuts = zip(begin[at:stop].tolist(), end[at + width - 1 : stop + width - 1].tolist(), strict=True)
        hashes = np.fromiter((digest(joined[a:b], 42) for a, b in cuts), np.uint64, stop - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """row_id, row_hash and fingerprint (long) of every row, over its whole text.

    Words are split at ASCII white space after lower-casing A-Z. A text with fewer words than a
    shingle is one shingle; one without words has fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle) for text in batch.column(2).to_pylist()]
            values = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), values], ["row_id", "row_hash", "fingerprint"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return small_batches(documents).select(id_key().alias("row_id"), text_hash().alias("row_hash"), text.alias("text")).mapInArrow(
        run, "row_id long, row_hash long, fingerprint long"
    )


def _segment_counts(value: Column) -> Column:
    """The bit counts of the two-bit segments side by side, each in its segment's own bits."""
    first = value.bitwiseAND(F.lit(0x5555555555555555))
    second = F.shiftrightunsigned(value, 1).bitwiseAND(F.lit(0x5555555555555555))
    return first.bitwiseXOR(second).bitwiseOR(F.shiftleft(first.bitwiseAND(second), 1))


def _cells(max_bits: int) -> list[int]:
    """Masks of the segments that make up each cell: every choice of half of the bands."""
    bands, segments = max(2 * max_bits, 1), 64 // SEGMENT_BITS
    band_masks = [0] * bands
    for segment in range(segments):
        band_masks[segment * bands // segments] |= 3 << (segment * SEGMENT_BITS)
    masks = [sum(chosen) for chosen in combinations(band_masks, bands - max_bits)]
    return [mask - 2**64 if mask >> 63 else mask for mask in masks]


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values within ``max_bits`` of each other.

    ``prints`` holds distinct values. Not every pair is returned: within a cell, a value already
    reached is not compared again, so a cell of mutual neighbours gives one link less than it has
    values. Cells of more than ``CELL_ROWS`` values are dealt into blocks and compared block by
    block in different tasks.
    """
    counts = _segment_counts(F.col("fingerprint"))
    cells = F.array(*(F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(mask))) for i, mask in enumerate(_cells(max_bits))))
    placed = prints.select("fingerprint", F.explode(cells).alias("cell"))
    sizes = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / CELL_ROWS).cast("int")
    block = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    # Block i meets every block j: the task (i, j) with i <= j gets the rows of both.
    meetings = F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(block, other).alias("i"), F.greatest(block, other).alias("j"))
    )
    return (
        placed.join(sizes, "cell")
        .select("fingerprint", "cell", F.explode(meetings).alias("meeting"))
        .groupBy("cell", "meeting")
        .agg(F.collect_list("fingerprint").alias("values"))
        .select("values")
        .mapInArrow(lambda batches: _linked(batches, max_bits), "a long, b long")
        .distinct()
    )


def _linked(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(0)
        values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        sizes = np.diff(bounds)
        first = bounds[:-1][sizes == 2]
        near = _near(values[first], values[first + 1], max_bits)
        found = [(values[first][near], values[first + 1][near])]
        for at in np.flatnonzero(sizes > 2):
            found += _forest(values[bounds[at] : bounds[at + 1]], max_bits)
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _forest(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of a spanning forest: each value reached is compared with those not reached yet."""
    left = values
    while len(left) > 1:
        waiting, left = [left[:1]], left[1:]
        while waiting and len(left):
            reached = waiting.pop()
            for value in reached:
                near = _near(np.broadcast_to(value, left.shape), left, max_bits)
                if near.any():
                    waiting.append(left[near])
                    yield np.full(int(near.sum()), value), left[near]
                    left = left[~near]


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether each pair differs in at most ``max_bits`` bits; first by Manhattan distance."""
    bound = _manhattan(a, b) <= max_bits
    near = np.zeros(len(a), bool)
    near[bound] = np.bitwise_count(a[bound] ^ b[bound]) <= max_bits
    return near


def _manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The Manhattan distance of the embeddings: counts are 0 to 2, so in unary (00, 01, 11) it
    is the number of differing bits."""
    odd = np.uint64(0x5555555555555555)
    one = np.uint64(1)
    unary = lambda x: ((x | (x >> one)) & odd) | ((x & (x >> one) & odd) << one)
    return np.bitwise_count(unary(a) ^ unary(b))


def near_duplicates(documents: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """One row per row of ``documents``: doc_id, row_id, row_hash, fingerprint (long), component,
    component_id.

    Documents link when their fingerprints differ in at most ``max_bits`` bits. component is the
    smallest fingerprint reachable over links and component_id the smallest doc_id, a missing doc_id
    counting as the smallest of all: groups apart can share a component_id, but no component.
    Null texts count as empty, and repeated rows are members like any other.
    """
    prints = stored(fingerprints(documents, shingle))
    owners = prints.groupBy("fingerprint").agg(F.min("row_id").alias("owner"))
    # Copies share a fingerprint: only distinct values are compared.
    reached = components(links(owners.select("fingerprint"), max_bits))
    labelled = reached.withColumnRenamed("node", "fingerprint").join(owners, "fingerprint")
    smallest = labelled.groupBy("component").agg(F.min("owner").alias("smallest"))
    classes = owners.join(
        labelled.join(smallest, "component").select("fingerprint", "component", "smallest"), "fingerprint", "left"
    ).select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), F.coalesce("smallest", "owner").alias("smallest")
    )
    return prints.join(classes, "fingerprint").select(
        id_value("row_id").alias("doc_id"),
        "row_id",
        "row_hash",
        "fingerprint",
        "component",
        id_value("smallest").alias("component_id"),
    )


def drop_near_duplicates(documents: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """One row of ``documents`` for each group of near copies, with all its columns: the one with
    the smallest doc_id, and of rows that share it, the one with the smallest text hash."""
    members = near_duplicates(documents, shingle, max_bits)
    first = members.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component", "row_id")
    return keep_rows(documents, first.agg(F.min("row_hash").alias("row_hash")))
