"""Exact duplicates of whole texts, found in compressed radix tries (Patricia tries).

Tasks first insert their own texts, so a text copied a million times leaves each task once. Texts
then meet in partitions by length and content hash, and are inserted as full byte strings: two
texts are one only if they end in the same node. A node keeps the row that stays. When a trie
outgrows its budget, its heaviest subtrees are written out and dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketvault.llm.common import id_key, id_value, keep_rows, small_batches, text_hash

#: Bytes of text that one trie holds before subtrees are spilled.
TRIE_BYTES = 32 << 20

Owner = tuple[int, int]  # row_id, row_hash: the greatest stays


class _Node:
    __slots__ = ("edge", "children", "owner", "count")

    def __init__(self, edge: bytes, owner: Owner | None = None, count: int = 0):
        self.edge, self.owner, self.count = edge, owner, count
        self.children: dict[int, _Node] = {}


def _shared(a: bytes, b: bytes, at: int) -> int:
    """How many leading bytes of ``a`` stand in ``b`` from ``at`` on; halves, then compares."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if b.startswith(a[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Byte strings with the greatest owner of each and the number of times it was inserted."""

    def __init__(self) -> None:
        self.root = _Node(b"")
        self.bytes = 0

    def insert(self, key: bytes, owner: Owner, count: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = _Node(key[at:], owner, count)
                self.bytes += len(key) - at + 200
                return
            if not key.startswith(child.edge, at):
                cut = _shared(child.edge, key, at)
                upper = _Node(child.edge[:cut])
                child.edge = child.edge[cut:]
                upper.children[child.edge[0]] = child
                node.children[key[at]] = child = upper
                self.bytes += 200
            node, at = child, at + len(child.edge)
        node.owner = owner if node.owner is None else max(node.owner, owner)
        node.count += count

    def spill(self, down_to: int) -> Iterator[tuple[bytes, Owner, int]]:
        """Write out whole subtrees, heaviest first, until ``down_to`` bytes are left."""
        if down_to <= 0:
            yield from _entries(self.root, b"")
            self.root, self.bytes = _Node(b""), 0
            return
        weights = {first: _weight(child) for first, child in self.root.children.items()}
        for first in sorted(weights, key=weights.get, reverse=True):
            if self.bytes <= down_to:
                return
            yield from _entries(self.root.children.pop(first), b"")
            self.bytes -= weights[first]


def _weight(top: _Node) -> int:
    total, waiting = 0, [top]
    while waiting:
        node = waiting.pop()
        total += len(node.edge) + 200
        waiting.extend(node.children.values())
    return total


def _entries(top: _Node, prefix: bytes) -> Iterator[tuple[bytes, Owner, int]]:
    waiting = [(top, prefix)]
    while waiting:
        node, before = waiting.pop()
        key = before + node.edge
        if node.owner is not None:
            yield key, node.owner, node.count
        waiting.extend((child, key) for child in node.children.values())


_PARTIAL = "n_bytes long, content_hash long, text binary, row_id long, row_hash long, n long"
_GROUP = "text_sha256 string, keep_row long, keep_hash long, group_size long"
_MEMBER = "row_id long, row_hash long, text_sha256 string"


def _own_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct text of the task, or several if its subtree was spilled between."""
    trie = RadixTrie()

    def rows(entries: Iterator[tuple[bytes, Owner, int]]) -> Iterator[pa.RecordBatch]:
        for part in _parts(entries):
            texts = [key for key, _, _ in part]
            hashes = [xxhash.xxh64_intdigest(key) - 2**63 for key in texts]
            columns = [[len(key) for key in texts], hashes, texts]
            columns += [[o[0] for _, o, _ in part], [o[1] for _, o, _ in part], [n for _, _, n in part]]
            names = ["n_bytes", "content_hash", "text", "row_id", "row_hash", "n"]
            types = [pa.binary() if name == "text" else pa.int64() for name in names]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), names)

    for batch in batches:
        for row_id, row_hash, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            trie.insert(text.lower(), (row_id, row_hash))  # bytes.lower() changes A-Z only
            if trie.bytes > TRIE_BYTES:
                yield from rows(trie.spill(TRIE_BYTES // 2))
    yield from rows(trie.spill(0))


def _all_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct text; rows come sorted by length and hash, so a trie over its
    budget is complete, and written out, as soon as the next key begins."""
    trie, last = RadixTrie(), None

    def rows() -> Iterator[pa.RecordBatch]:
        for part in _parts(trie.spill(0)):
            columns = [[hashlib.sha256(key).hexdigest() for key, _, _ in part], [o[0] for _, o, _ in part]]
            columns += [[o[1] for _, o, _ in part], [n for _, _, n in part]]
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
            names = ["text_sha256", "keep_row", "keep_hash", "group_size"]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), names)

    for batch in batches:
        for n_bytes, content_hash, text, row_id, row_hash, n in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            if trie.bytes > TRIE_BYTES and (n_bytes, content_hash) != last:
                yield from rows()
            trie.insert(text, (row_id, row_hash), n)
            last = n_bytes, content_hash
    yield from rows()


def _parts(entries: Iterator[tuple[bytes, Owner, int]], most: int = 8 << 20) -> Iterator[list]:
    """The entries in lists of about ``most`` bytes of text."""
    part, size = [], 0
    for entry in entries:
        part.append(entry)
        size += len(entry[0]) + 100
        if size > most:
            yield part
            part, size = [], 0
    if part:
        yield part


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(text.lower()).hexdigest() for text in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(digests, pa.string())], ["row_id", "row_hash", "text_sha256"]
        )


def text_groups(documents: DataFrame) -> DataFrame:
    """One row per distinct text: its digest, the row that stays and the number of rows.

    Texts are equal when they are the same after lower-casing A-Z; null counts as empty. The row
    with the greatest doc_id stays; of rows that share it, the one with the greater text hash.
    """
    return (
        _rows(documents)
        .mapInArrow(_own_texts, _PARTIAL)
        .repartition("n_bytes", "content_hash")
        .sortWithinPartitions("n_bytes", "content_hash")
        .mapInArrow(_all_texts, _GROUP)
    )


def duplicates(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: doc_id, keep_id, group_size, kept, text_sha256.

    A missing doc_id counts as the smallest. Rows that repeat both id and text are all marked as
    the row that stays would be; ``drop_duplicates`` keeps one of them.
    """
    members = _rows(documents).mapInArrow(_digests, _MEMBER)
    return members.join(text_groups(documents), "text_sha256").select(
        id_value("row_id").alias("doc_id"),
        id_value("keep_row").alias("keep_id"),
        "group_size",
        ((F.col("row_id") == F.col("keep_row")) & (F.col("row_hash") == F.col("keep_hash"))).alias("kept"),
        "text_sha256",
    )


def _rows(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return small_batches(documents).select(id_key().alias("row_id"), text_hash().alias("row_hash"), text.alias("text"))


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """One row of ``documents`` for each distinct text, with all its columns."""
    groups = text_groups(documents)
    return keep_rows(documents, groups.select(F.col("keep_row").alias("row_id"), F.col("keep_hash").alias("row_hash")))
