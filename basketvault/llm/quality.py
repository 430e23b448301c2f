"""Text quality from random-indexing word vectors and a small neural network.

Each word has a sparse random index vector, drawn from its hash. Its word vector adds up the index
vectors of the words found next to it: anywhere in the corpus for words that several labelled texts share, as the
network can only learn from these, and in the scored text for all others. So the table of vectors that tasks
hold follows the labelled sample, however large the corpus grows. A document is the mean of its words'
vectors, next to the mean of how they are written (letter case, digits, marks, length, repetition).
A two-layer network turns both into a probability; a temperature fitted on rows it did not train on
keeps that probability honest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketvault.llm.common import labelled_sample, small_batches
from basketvault.llm.words import Words, pieces

#: Written forms are told apart up to this many.
FORMS = 1024
#: An index vector has one entry of 1 or -1 in each of its blocks.
BLOCKS, BLOCK = 6, 8
DIMENSIONS = BLOCKS * BLOCK
#: Running words whose neighbours a task adds up before it passes them on, and how often a word may occur
#: in them to be passed on with its neighbours one by one.
TASK_WORDS, FEW = 3_000_000, 4
PART_WORDS = 250_000
#: Labelled rows that the network is fitted on at most.
SAMPLE_ROWS = 20_000
HIDDEN, EPOCHS, BATCH_ROWS, STEP = 32, 60, 256, 0.003

# Classes of bytes: lower case (and all non-ASCII letters), upper case, digit, and single marks.
_CLASS = np.full(256, 3, np.int64)
_CLASS[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_MARKS = ".,;:!?|#$%&*<>/=_-()[]{}\"'"
_CLASS[[ord(mark) for mark in _MARKS]] = 4 + np.arange(len(_MARKS))


def forms(words: Words) -> np.ndarray:
    """The written form of each word, below FORMS: classes of its first two and last two bytes,
    its length up to 15, and whether it repeats the word before it."""
    classes = _CLASS[words.data]
    last = words.end - 1
    key = np.minimum(words.end - words.start, 15)
    for at in (words.start, np.minimum(words.start + 1, last), np.maximum(last - 1, words.start), last):
        key = key * 32 + classes[at]
    hashes = words.hashes()
    key = key * 2
    key[1:] += (hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])
    mixed = (key.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(40)).astype(np.int64) % FORMS


def _codes(hashes: np.ndarray) -> np.ndarray:
    """The index vectors of hashed words in 24 bits: for each block three for the place and one for the
    sign. Zero stands for no word."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return np.maximum(mixed >> np.uint64(40), 1).astype(np.uint32)


def index_vectors(codes: np.ndarray) -> np.ndarray:
    vectors = np.zeros((len(codes), DIMENSIONS), np.int32)
    for block in range(BLOCKS):
        bits = (codes >> np.uint32(4 * block)).astype(np.int64)
        vectors[np.arange(len(codes)), block * BLOCK + (bits & 7)] = np.where(codes > 0, 1 - 2 * (bits >> 3 & 1), 0)
    return vectors


_FORM_VECTORS = (index_vectors(_codes(np.arange(1, FORMS + 1, dtype=np.uint64) << np.uint64(32))) / np.sqrt(BLOCKS)).astype(np.float32)


def _sides(words: Words, hashes: np.ndarray) -> np.ndarray:
    """The codes of the words before and after each word in its text."""
    codes, same = _codes(hashes), words.row[1:] == words.row[:-1]
    sides = np.zeros((len(codes), 2), np.uint32)
    sides[1:, 0] = codes[:-1] * same
    sides[:-1, 1] = codes[1:] * same
    return sides


def _summed(word: np.ndarray, sides: np.ndarray, distinct: int) -> np.ndarray:
    """The sum of the index vectors in ``sides`` for each of ``distinct`` words."""
    codes = sides.ravel()
    word, codes = np.repeat(word, 2)[codes > 0] * BLOCK, codes[codes > 0].astype(np.int64)
    sums = np.empty((distinct, BLOCKS, BLOCK), np.int32)
    for block in range(BLOCKS):
        bits = codes >> (4 * block)
        sums[:, block] = np.bincount(word + (bits & 7), 1.0 - 2 * (bits >> 3 & 1), distinct * BLOCK).reshape(-1, BLOCK)
    return sums.reshape(-1, DIMENSIONS)


def _found(wanted: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash lies in the sorted array ``wanted``, and whether it is there."""
    at = np.minimum(np.searchsorted(wanted, hashes), max(len(wanted) - 1, 0))
    return at, wanted[at] == hashes if len(wanted) else np.zeros(len(hashes), bool)


def _neighbours(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each of the ``wanted`` words occurs, and the sum of the index vectors next to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in batches:
            for words in pieces(batch.column(0)):
                hashes = words.hashes()
                _, known = _found(wanted, hashes)
                parts.append((hashes[known], _sides(words, hashes)[known]))
                waiting += len(parts[-1][0])
                if waiting >= TASK_WORDS:
                    yield from _packed(parts)
                    waiting = 0
        if waiting:
            yield from _packed(parts)

    return run


def _packed(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """One row for each word, as short as it can be: the codes themselves for the FEW times that most words
    occur, else their sum. ``parts`` is emptied."""
    hashes, sides = map(np.concatenate, zip(*parts, strict=True))
    parts.clear()
    order = np.argsort(hashes)
    hashes, sides = hashes[order], sides[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    counts = np.diff(first, append=len(hashes))

    def rows(chosen: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        data = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1)
        lists = pa.FixedSizeBinaryArray.from_buffers(pa.binary(data.shape[1]), len(data), [None, pa.py_buffer(data)])
        columns = [pa.array(hashes[first[chosen]].view(np.int64)), pa.array(counts[chosen]), lists.cast(pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n", "around"])

    for n in range(1, FEW + 1):
        chosen = np.flatnonzero(counts == n)
        if len(chosen):
            codes = sides[first[chosen][:, None] + np.arange(n)]
            yield rows(chosen, codes.view(np.uint8).reshape(len(chosen), 2 * n, 4)[:, :, :3])
    many = np.flatnonzero(counts > FEW)
    # A part at a time: sums take many times the room of the codes.
    for part in np.array_split(many, max(1, len(hashes) // PART_WORDS)):
        if len(part):
            times = np.repeat(np.arange(len(part)), counts[part])
            within = np.arange(len(times)) - np.repeat(np.cumsum(counts[part]) - counts[part], counts[part])
            sums = _summed(times, sides[first[part][times] + within], len(part))
            small = np.abs(sums).max(1) < 128
            for chosen, kind in ((small, np.int8), (~small, np.int32)):
                if chosen.any():
                    yield rows(part[chosen], sums[chosen].astype(kind))


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words, counts and sums of rows from ``_packed``."""
    packed = batch.column(2)
    offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
    data, lengths = np.frombuffer(packed.buffers()[2], np.uint8), np.diff(offsets)
    sums = np.empty((len(batch), DIMENSIONS), np.int32)
    for length in np.unique(lengths).tolist():
        chosen = np.flatnonzero(lengths == length)
        values = data[offsets[chosen][:, None] + np.arange(length)]
        if length <= 6 * FEW:
            codes = np.zeros((len(chosen), length // 3, 4), np.uint8)
            codes[:, :, :3] = values.reshape(len(chosen), -1, 3)
            sums[chosen] = index_vectors(codes.view(np.uint32).ravel()).reshape(len(chosen), -1, DIMENSIONS).sum(1)
        else:
            sums[chosen] = values.view(np.int8 if length == DIMENSIONS else np.int32)
    return batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy(), sums


def _merged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words with the sums of their counts and neighbours; equal words lie side by side."""
    words, counts, sums = (np.concatenate(column) for column in zip(*parts, strict=True))
    first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
    return words[first], np.add.reduceat(counts, first), np.add.reduceat(sums, first, axis=0)


def _directions(hashes: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Unit word vectors, in 127ths. Each word's own index vector stays in, so that words with like
    neighbours remain apart."""
    around = around / np.maximum(np.linalg.norm(around, axis=1, keepdims=True), 1e-9)
    vectors = around + index_vectors(_codes(hashes)) / np.sqrt(BLOCKS)
    return np.rint(127 * vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.int8)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vector of each word, from its rows, which lie side by side."""

    def vectors(words: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        rows = pa.array([row.tobytes() for row in _directions(words, sums)], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), rows], ["word", "vector"])

    held = []
    for batch in batches:
        if len(batch):
            # The last word may go on in the next batch.
            merged = _merged([*held, _unpacked(batch)])
            held = [tuple(column[-1:] for column in merged)]
            yield vectors(*(column[:-1] for column in merged))
    if held:
        yield vectors(*held[0])


@dataclass
class WordVectors:
    """Vectors of words, sorted by hash."""

    words: np.ndarray
    vectors: np.ndarray

    def of(self, words: Words) -> np.ndarray:
        """The vector of each word of a piece."""
        hashes = words.hashes()
        distinct, word = np.unique(hashes, return_inverse=True)
        found = np.zeros((len(distinct), DIMENSIONS), np.int8)
        at, known = _found(self.words, distinct)
        found[known] = self.vectors[at[known]]
        if not known.all():
            rare = ~known[word]
            place = np.cumsum(~known) - 1
            around = _summed(place[word[rare]], _sides(words, hashes)[rare], int((~known).sum()))
            found[~known] = _directions(distinct[~known], around)
        return (found.astype(np.float32) / 127)[word]


def shared_words(texts: DataFrame) -> np.ndarray:
    """Hashes of the words found in several of the ``texts``, or far apart in a long one, in order."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in pieces(batch.column(0)):
                hashes = words.hashes()
                order = np.lexsort((hashes, words.row))
                again = (np.diff(hashes[order].view(np.int64)) == 0) & (np.diff(words.row[order]) == 0)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[order][np.append(True, ~again)].view(np.int64))], ["word"])

    found = texts.select("text").mapInArrow(distinct, "word long").groupBy("word").count().where("count > 1")
    return np.sort(found.select("word").toArrow().column("word").to_numpy().view(np.uint64))


def word_vectors(documents: DataFrame, wanted: np.ndarray) -> WordVectors:
    """Vectors of the ``wanted`` words (hashes in order), from their neighbours in all documents."""
    parts = documents.select("text").mapInArrow(_neighbours(wanted), "word long, n long, around binary")
    sides = parts.repartition("word").sortWithinPartitions("word")
    table = sides.mapInArrow(_added, "word long, vector binary").toArrow()
    words = table.column("word").to_numpy().view(np.uint64)
    vectors = table.column("vector").cast(pa.binary(DIMENSIONS)).combine_chunks()
    vectors = np.frombuffer(vectors.buffers()[1], np.int8) if len(words) else np.empty(0, np.int8)
    order = np.argsort(words)
    return WordVectors(words[order], vectors.reshape(-1, DIMENSIONS)[order])


def pooled(texts: pa.Array, vectors: WordVectors) -> np.ndarray:
    """The mean word vector and the mean written form of each text; zeros for a text without words."""
    counts = np.zeros(len(texts))
    sums = np.zeros((len(texts), 2 * DIMENSIONS))
    for words in pieces(texts):
        rows, first = np.unique(words.row, return_index=True)
        # Rows come in order: each row's words are one run.
        sums[rows, :DIMENSIONS] += np.add.reduceat(vectors.of(words), first, axis=0)
        sums[rows, DIMENSIONS:] += np.add.reduceat(_FORM_VECTORS[forms(words)], first, axis=0)
        counts[rows] += np.diff([*first, len(words.row)])
    return sums / np.maximum(counts, 1)[:, None]


@dataclass
class Network:
    """Inputs to HIDDEN rectified units to one logit, which ``temperature`` divides."""

    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum(inputs @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(inputs) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(inputs: np.ndarray, labels: np.ndarray) -> Network:
    """Fit on four fifths of the rows (Adam, cross entropy) and calibrate on the last fifth."""
    random = np.random.default_rng(0)
    order = random.permutation(len(inputs))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    width = inputs.shape[1]
    weights = [random.normal(0, np.sqrt(2 / width), (width, HIDDEN)), np.zeros(HIDDEN)]
    weights += [random.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1)]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    steps = 0
    for _ in range(EPOCHS):
        for rows in np.array_split(random.permutation(train), max(1, len(train) // BATCH_ROWS)):
            if not len(rows):
                continue
            x, (w1, b1, w2, b2) = inputs[rows], weights
            hidden = np.maximum(x @ w1 + b1, 0)
            error = (_sigmoid(hidden @ w2 + b2) - labels[rows]) / len(rows)
            back = np.outer(error, w2) * (hidden > 0)
            steps += 1
            for i, slope in enumerate([x.T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope**2
                change = means[i] / (1 - 0.9**steps) / (np.sqrt(squares[i] / (1 - 0.999**steps)) + 1e-8)
                weights[i] = weights[i] - STEP * change
    network = Network(weights)
    if len(held):
        logits, truth = network.logits(inputs[held]), labels[held]
        tried = np.geomspace(0.25, 8, 60)
        losses = [np.mean(np.logaddexp(0, np.where(truth == 1, -logits, logits) / t)) for t in tried]
        network.temperature = float(tried[np.argmin(losses)])
    return network


def classifier(
    documents: DataFrame, labels: DataFrame, modulus: int, held_out: int, sample_rows: int = SAMPLE_ROWS
) -> Callable[[pd.Series], np.ndarray] | None:
    """What gives texts the probability of good quality; None without any usable label.

    Labels come from at most ``sample_rows`` rows of ``labels`` (doc_id, quality) outside fold
    ``held_out`` of ``modulus``; word vectors come from all documents.
    """
    sample = labelled_sample(small_batches(documents), labels, "quality", modulus, held_out, sample_rows)
    if sample.isEmpty():
        return None
    shared = documents.sparkSession.sparkContext.broadcast(word_vectors(documents, shared_words(sample)))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pooled(batch.column(0), shared.value).astype(np.float32)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), 2 * DIMENSIONS).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([lists, batch.column(1)], ["vector", "label"])

    # Sorted, so that the fit doesn't depend on the order in which tasks end.
    rows = sample.mapInArrow(pool, "vector array<float>, label int").orderBy("label", "vector").toArrow()
    truth = rows.column("label").to_numpy().astype(float)
    # One array for all rows: an object for each would take the driver several times the room.
    inputs = rows.column("vector").combine_chunks().flatten().to_numpy().astype(float).reshape(len(truth), 2 * DIMENSIONS)
    del rows
    pa.default_memory_pool().release_unused()
    network = fit(inputs, truth)
    return lambda texts: network.probabilities(pooled(pa.array(texts, pa.string()), shared.value))


def score(
    documents: DataFrame,
    labels: DataFrame,
    modulus: int,
    held_out: int,
    sample_rows: int = SAMPLE_ROWS,
    column: str = "score",
) -> DataFrame:
    """``documents`` with ``column``, the probability that a text is of good quality.

    Only the text is looked at; see ``classifier`` for what is learnt from. Null and empty texts have a
    zero vector and are scored like others; without any usable label every score is 0.5. An existing
    column of that name is replaced.
    """
    judge = classifier(documents, labels, modulus, held_out, sample_rows)
    return documents.withColumn(column, F.lit(0.5) if judge is None else probability(judge)("text"))


def probability(judge: Callable[[pd.Series], np.ndarray]) -> Callable[[str], Column]:
    """``judge`` as a function of a text column."""

    @F.pandas_udf("double")
    def judged(texts: pd.Series) -> pd.Series:
        return pd.Series(judge(texts))

    return judged
