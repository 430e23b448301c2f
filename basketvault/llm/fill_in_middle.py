"""Fill-in-the-middle training texts, as piece tables.

A document isn't rewritten: it becomes descriptors (buffer, start, length) over two buffers that never change, its
text and the sentinels. Cutting splits the text's descriptor at line ends, an arrangement permutes the
descriptors, the inverse permutation restores the text, and digests read the pieces one by one. Only
``written`` puts an arranged text together.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Sentinels before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = SENTINELS = ("<P>", "<S>", "<M>")
SENTINEL_BUFFER = "".join(SENTINELS)
#: Pieces of the text (buffer 0) and sentinels (buffer 1) in the order in which each form writes them.
ORDERS = {"psm": (PREFIX, "prefix", SUFFIX, "suffix", MIDDLE, "middle"), "spm": (SUFFIX, "suffix", PREFIX, "prefix", MIDDLE, "middle")}


@dataclass(frozen=True)
class Plan:
    """How documents are drawn: per cent of them that are transformed, per cent of those with the suffix first."""

    seed: int = 7
    transformed: int = 100
    suffix_first: int = 50


def piece(buffer: int, start: Column | int, length: Column | int) -> Column:
    as_int = [x.cast("int") if isinstance(x, Column) else F.lit(x) for x in (start, length)]
    return F.struct(F.lit(buffer).alias("buffer"), as_int[0].alias("start"), as_int[1].alias("length"))


def line_count(text: Column) -> Column:
    """Lines of a text; a last one without a line feed counts if it isn't empty."""
    feeds = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return feeds + ((F.length(text) > 0) & ~F.endswith(text, F.lit("\n"))).cast("int")


def _chars_before(text: Column, line: Column, lines: Column) -> Column:
    """Code points in the first ``line`` of ``lines`` lines."""
    # substring_index takes a column as count only in SQL.
    head = F.call_function("substring_index", text, F.lit("\n"), line.cast("int"))
    return F.when(line == 0, 0).when(line == lines, F.length(text)).otherwise(F.length(head) + 1)


def arrange(documents: DataFrame, plan: Plan = Plan()) -> DataFrame:
    """Each document's doc_id, text, number of ``lines``, ``form`` (psm, spm or plain) and ``pieces``.

    A hash of the seed and doc_id chooses the form and the two cuts, so a document is arranged alike in every
    run, and repeated rows alike. A null text is empty; empty texts and those that hold a sentinel stay plain, as one piece. A null id
    counts like an empty one. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{plan.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    drawn = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.array(*draws).alias("draws"))
    counted = drawn.withColumn("lines", line_count(F.col("text")).cast("long"))
    cuts = [F.col("draws")[i] % (F.col("lines") + 1) for i in range(2)]
    plain = (F.length("text") == 0) | (F.col("draws")[2] % 100 >= plan.transformed)
    for sentinel in SENTINELS:
        plain |= F.contains("text", F.lit(sentinel))
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < plan.suffix_first, "spm").otherwise("psm")
    cut = counted.select(
        "doc_id", "text", "lines", form.alias("form"),
        *[_chars_before(F.col("text"), end, F.col("lines")).alias(name) for name, end in (("a", F.least(*cuts)), ("b", F.greatest(*cuts)))],
    )
    size = F.length("text")
    cut_pieces = {"prefix": piece(0, 0, F.col("a")), "middle": piece(0, F.col("a"), F.col("b") - F.col("a")), "suffix": piece(0, F.col("b"), size - F.col("b"))}
    cut_pieces |= {s: piece(1, SENTINEL_BUFFER.index(s), len(s)) for s in SENTINELS}
    arranged = F.array(piece(0, 0, size))
    for name, order in ORDERS.items():
        arranged = F.when(F.col("form") == name, F.array(*[cut_pieces[p] for p in order])).otherwise(arranged)
    return cut.select("doc_id", "text", "lines", "form", arranged.alias("pieces"))


def written(text: Column, pieces: Column) -> Column:
    """The arranged text: all pieces in their order."""
    def cut(p: Column) -> Column:
        source = F.when(p["buffer"] == 0, text).otherwise(F.lit(SENTINEL_BUFFER))
        return F.substring(source, p["start"] + 1, p["length"])

    return F.array_join(F.transform(pieces, cut), "")


def restored(output: Column, form: Column) -> Column:
    """The original text's pieces, over an arranged text as buffer 0: what lies between its sentinels, put
    back in order. A plain text is one piece."""
    whole = F.array(piece(0, 0, F.length(output)))
    for name, order in ORDERS.items():
        marks = order[::2]
        at = [F.locate(marks[0], output), F.locate(marks[1], output), F.locate(marks[2], output)]
        ends = [*at[1:], F.length(output) + 1]
        between = {
            part: piece(0, begin + len(mark) - 1, end - begin - len(mark))
            for part, mark, begin, end in zip(order[1::2], marks, at, ends, strict=True)
        }
        whole = F.when(form == name, F.array(*[between[p] for p in ("prefix", "middle", "suffix")])).otherwise(whole)
    return whole


@F.pandas_udf(T.StringType())
def digest(texts: pd.Series, pieces: pd.Series) -> pd.Series:
    """SHA-256 of arranged texts in UTF-8, fed piece by piece."""
    def of(text: str, descriptors) -> str:
        found = hashlib.sha256()
        for p in descriptors:
            source = text if p["buffer"] == 0 else SENTINEL_BUFFER
            found.update(source[p["start"] : p["start"] + p["length"]].encode())
        return found.hexdigest()

    return pd.Series([of(t, p) for t, p in zip(texts, pieces, strict=True)], dtype="object")
