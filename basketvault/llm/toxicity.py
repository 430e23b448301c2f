"""Toxic passages as maximum-scoring segments of word log-odds.

Word weights are log-odds between toxic and clean labelled texts with an informative Dirichlet prior
taken from the whole corpus. A linear-time scan then finds every maximal-scoring run of words, and
extreme-value statistics turn the runs' scores into the chance that clean text of that length
would hold as much: long documents aren't toxic for being long.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketvault.llm.common import labelled_sample, small_batches
from basketvault.llm.words import Words, pieces

#: Labelled rows from which word weights are learnt at most. It bounds the list of weighted terms.
SAMPLE_ROWS = 20_000
#: Bytes of a stem. Stems carry the weight of inflected forms that are too rare to be known.
STEM_BYTES = 4
#: Weights are log-odds moved this many standard errors towards zero, so that neither rare terms nor
#: chance make a text toxic or clean.
ERRORS = 1.0
#: Labelled texts that a term must be in. Fewer say nothing of other texts.
LEAST_TEXTS = 3
#: Strength of the prior in texts (a quarter of a text at least for any term), and what each word
#: costs a passage, so that words which are only slightly more common in toxic text don't add up.
PRIOR_TEXTS, LEAST_PRIOR, COST = 20.0, 0.25, 0.75
#: Passages are reported if clean text would hold one like it less often than this; a document that
#: clean text matches this often scores one half.
CHANCE = 0.001
_STEM = np.uint64(0x5851F42D4C957F2D)


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word and its stem, as hashes that differ even if the two are the same letters."""
    return words.hashes(), words.hashes(STEM_BYTES) ^ _STEM


@dataclass
class Lexicon:
    """Weights of terms, sorted by hash, and what runs of them to expect in clean text: ``rate``
    for each word, of which a part exp(-decay * x) scores x or more. Texts differ in how many they
    hold, so unlikely ones are ``spread`` times as many, in logarithms, as chance alone would make."""

    terms: np.ndarray
    weights: np.ndarray
    rate: float = 1.0
    decay: float = 1.0
    spread: float = 1.0

    def expected(self, score: float, words: int) -> float:
        """Runs of at least ``score`` that clean text of ``words`` words holds on average."""
        return max(words * self.rate * math.exp(-min(self.decay * score, 600)), 1e-300)

    def weigh(self, words: Words) -> np.ndarray:
        """The weight of each word, its stem's if the word has none, and zero if neither has."""
        found = [self._of(terms) for terms in _terms(words)]
        return np.where(found[0] != 0, found[0], found[1])

    def _of(self, terms: np.ndarray) -> np.ndarray:
        if not len(self.terms):
            return np.zeros(len(terms))
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, self.weights[at], 0.0)


def _sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each term, by label; a label's ``total`` is the sum over its terms."""
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        parts = [
            pd.DataFrame({"label": labels[words.row], "row": words.row, "term": terms.view(np.int64)})
            for words in pieces(batch.column(0))
            for terms in _terms(words)
        ]
        if parts:
            counts = pd.concat(parts).drop_duplicates().groupby(["term", "label"]).size().reset_index(name="texts")
            totals = counts.groupby("label")["texts"].sum().reset_index()
            counts = pd.concat([counts.assign(total=False), totals.assign(term=0, total=True)])
            names = ["total", "term", "label", "texts"]
            yield pa.RecordBatch.from_arrays([pa.array(counts[c].to_numpy()) for c in names], names)


def learn(documents: DataFrame, sample: DataFrame) -> Lexicon:
    """Weights from a bounded ``sample`` (text, label 1 for toxic) and the corpus ``documents``."""
    counts = sample.mapInArrow(_sample_counts, "total boolean, term long, label int, texts long")
    # A term counts once for each text: words repeat within a text, which says nothing new.
    by_label = [F.sum(F.when(F.col("label") == label, F.col("texts")).otherwise(0)) for label in (1, 0)]
    counts = counts.groupBy("total", "term").agg(by_label[0].alias("toxic"), by_label[1].alias("clean"))
    texts = sample.count()
    rows = counts.where(F.col("total") | (F.col("toxic") + F.col("clean") >= LEAST_TEXTS)).toPandas()
    totals = rows[rows["total"]]
    n_toxic, n_clean = (float(totals[c].sum()) for c in ("toxic", "clean"))
    rows = rows[~rows["total"]]
    terms = rows["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    terms = terms[order]
    toxic, clean = (rows[c].to_numpy(float)[order] for c in ("toxic", "clean"))
    if not len(terms) or not n_toxic or not n_clean:
        return Lexicon(np.empty(0, np.uint64), np.empty(0))

    def corpus_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Texts that hold each term, and at the end the texts with words.
        seen = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for words in pieces(batch.column(0)):
                seen[-1] += len(np.unique(words.row))
                for found in _terms(words):
                    at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                    known = terms[at] == found
                    by_text = np.unique(words.row[known] * len(terms) + at[known])
                    seen[:-1] += np.bincount(by_text % len(terms), minlength=len(terms))
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], ["at", "n"])

    found = documents.select("text").mapInArrow(corpus_counts, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    found = found.toPandas()
    corpus = np.zeros(len(terms) + 1)
    corpus[found["at"]] = found["n"]
    # The prior is as strong as PRIOR_TEXTS texts with the corpus's share of each term, dealt to both
    # labels by their size: a term that neither holds then has no weight. Totals are terms, not texts,
    # so that long texts, which hold more of everything, don't stand out.
    prior = np.maximum(PRIOR_TEXTS * corpus[:-1] / max(corpus[-1], 1), LEAST_PRIOR)
    odds, variance = [], np.zeros(len(terms))
    for n, total in ((toxic, n_toxic), (clean, n_clean)):
        part = 2 * total / (n_toxic + n_clean)
        n, total = n + part * prior, total + part * PRIOR_TEXTS * (n_toxic + n_clean) / texts
        odds.append(np.log(n / np.maximum(total - n, 1)))
        variance += 1 / n
    ratio = odds[0] - odds[1]
    weights = np.sign(ratio) * np.maximum(np.abs(ratio) - ERRORS * np.sqrt(variance), 0)
    return Lexicon(terms[weights != 0], weights[weights != 0])


def calibrate(lexicon: Lexicon, clean: DataFrame) -> Lexicon:
    """``lexicon`` with the rate and decay of runs in ``clean`` texts it was not learnt from.

    Scores of chance runs fall off exponentially, as the best of many do (a Gumbel tail).
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, lengths = zip(*_runs(batch.column(0), lexicon), strict=True)
            above = [score for runs in found for score, _, _ in runs]
            columns = [[sum(lengths)], [len(above)], [float(sum(above))]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["words", "runs", "above"])

    totals = clean.select("text").mapInArrow(runs, "words long, runs long, above double")
    words, count, above = totals.agg(F.sum("words"), F.sum("runs"), F.sum("above")).first()
    # One run that scores one more is added, so that none found doesn't mean none possible.
    count, above = (count or 0) + 1, (above or 0.0) + 1
    lexicon = replace(lexicon, rate=count / max(words or 0, 1), decay=count / above)

    def surprises(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chance([score for score, _, _ in runs], n, lexicon) for runs, n in _runs(batch.column(0), lexicon)]
            yield pa.RecordBatch.from_arrays([pa.array([-math.log(max(one, 1e-300)) for one in found])], ["surprise"])

    # If chance alone were at work, the chances' negative logarithms would be 1 on average.
    surprise = clean.select("text").mapInArrow(surprises, "surprise double").agg(F.avg("surprise")).first()[0]
    return replace(lexicon, spread=max(1.0, surprise or 0.0))


def segments(weights: list[float], gaps: list[float]) -> list[tuple[float, int, int]]:
    """All maximal-scoring runs of a sequence, in linear time: (score, first, last) positions.

    ``weights`` are the positive scores and ``gaps`` the (positive) cost before each of them.
    """
    runs: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, last, nearest lower run
    total = 0.0
    for at, (weight, gap) in enumerate(zip(weights, gaps, strict=True)):
        before = total - gap
        total = after = before + weight
        first = at
        below = len(runs) - 1
        while below >= 0:
            # Follow links to the nearest run that begins lower; only such a run can be joined.
            if runs[below][0] >= before:
                below = runs[below][4]
            elif runs[below][1] >= after:
                break
            else:
                before, first = runs[below][0], runs[below][2]
                joined, below = below, runs[below][4]
                del runs[joined:]
        runs.append((before, after, first, at, below))
    return [(after - before, first, last) for before, after, first, last, _ in runs]


def _runs(texts: pa.Array, lexicon: Lexicon) -> Iterator[tuple[list[tuple[float, int, int]], int]]:
    """Of each text its maximal-scoring runs (score, first word, end) and its number of words."""
    hits: list[list[tuple[int, float, float]]] = [[] for _ in range(len(texts))]  # place, score, cost before it
    lengths, owed = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    for words in pieces(texts):
        rows, first, counts = np.unique(words.row, return_index=True, return_counts=True)
        scores = lexicon.weigh(words) - COST
        costs = np.concatenate([[0.0], np.cumsum(np.maximum(-scores, 0))])
        for row, begin, count in zip(rows.tolist(), first.tolist(), counts.tolist(), strict=True):
            at = begin + np.flatnonzero(scores[begin : begin + count] > 0)
            paid = np.concatenate([[costs[begin] - owed[row]], costs[at]])
            places = lengths[row] + at - begin
            hits[row].extend(zip(places.tolist(), scores[at].tolist(), np.diff(paid).tolist(), strict=True))
            owed[row] = costs[begin + count] - paid[-1]
            lengths[row] += count
    for found, length in zip(hits, lengths.tolist(), strict=True):
        runs = segments([score for _, score, _ in found], [cost for _, _, cost in found])
        yield [(score, found[first][0], found[last][0] + 1) for score, first, last in runs], length


def chance(scores: list[float], words: int, lexicon: Lexicon) -> float:
    """How likely clean text of ``words`` words holds as much: the least over k of the Poisson
    chance of k runs that reach the k-th best score, where more than expected do."""
    least = 1.0
    for k, score in enumerate(sorted(scores, reverse=True), 1):
        expected = lexicon.expected(score, words)
        if k == 1:
            least = -math.expm1(-expected)
        elif k > expected:
            term = more = math.exp(k * math.log(expected) - expected - math.lgamma(k + 1))
            above = k
            while term > more * 1e-9:
                above += 1
                term *= expected / above
                more += term
            least = min(least, more)
        if least < 1e-9:
            break
    return least ** (1 / lexicon.spread)


def passages(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, falling with the chance above) and ``passages``.

    Passages are the significant runs, as word positions from 0, end exclusive, with their score.
    Null and empty texts have score 0 and no passage. Columns of these names are replaced.
    """

    @F.pandas_udf("score double, passages array<struct<first: int, end: int, score: double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        judged = []
        for runs, words in _runs(pa.array(texts, pa.string()), lexicon):
            telling = [run for run in runs if chance([run[0]], words, lexicon) <= CHANCE]
            found = [{"first": first, "end": end, "score": score} for score, first, end in telling]
            likely = chance([score for score, _, _ in runs], words, lexicon)
            judged.append((CHANCE / (CHANCE + likely) if runs else 0.0, found))
        return pd.DataFrame(judged, columns=["score", "passages"])

    kept = [c for c in documents.columns if c not in ("score", "passages")]
    scanned = documents.select(F.struct(*kept).alias("row"), scan("text").alias("found"))
    return scanned.select("row.*", "found.score", "found.passages")


def score(
    documents: DataFrame, labels: DataFrame, modulus: int, held_out: int, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """``documents`` with score and passages, learnt from ``labels`` (doc_id, toxic) outside fold
    ``held_out`` of ``modulus``. Without usable labels nothing is toxic."""
    sample = labelled_sample(small_batches(documents), labels, "toxic", modulus, held_out, sample_rows)
    # Half of the clean texts are kept from the weights, to see what these find in clean text.
    aside = (F.col("label") == 0) & (F.pmod(F.xxhash64("text"), F.lit(2)) == 0)
    return passages(documents, calibrate(learn(documents, sample.where(~aside)), sample.where(aside)))
