"""Byte-level BPE encoding and decoding of a corpus through a table of distinct words.

The vocabulary's split pattern runs in Spark. Each distinct word is counted, the frequent ones are
encoded once into a word table, and the ids are joined back to the texts by word and position.
The table is bounded, so every task can hold it; words beyond it (the rare tail, a few percent of
all occurrences) are encoded where they occur, once per batch. Decoding joins ids to the bytes of
their pieces, a table as long as the vocabulary.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from basketvault.llm.common import small_batches, stored

#: Most words that the table holds: about 20 MB in a task.
TABLE_WORDS = 200_000
#: Words above this length are encoded where they occur, which bounds the table's bytes.
TABLE_WORD_CHARS = 64
#: Running words that a worker looks up at once.
BATCH_WORDS = 200_000
_IDS = pa.list_(pa.int32())
#: Unicode's White_Space, which Java's ``\s`` covers only in part.
_SPACES = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def read_vocabulary(path: str) -> str:
    """The tokenizer's JSON text, read on the driver and sent to the tasks as it is."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def split_pattern(vocabulary: str) -> str:
    """The byte-level split as a Java pattern; special tokens are words of their own.

    White space before a special token is cut as it is at the end of a text.
    """
    special = "|".join(
        re.sub(r"([^\w ])", r"\\\1", token["content"]) for token in json.loads(vocabulary)["added_tokens"]
    )
    s = _SPACES
    marks, end = rf"[^{s}\p{{L}}\p{{N}}]", rf"[{s}]|\z"
    if special:
        marks, end = rf"(?:(?!{special}){marks})", f"{end}|{special}"
    split = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?{marks}+|[{s}]+(?={end})|[{s}]+"
    return f"{special}|{split}" if special else split


@dataclass
class WordTable:
    """Words and their token ids."""

    words: pa.StringArray
    ids: pa.ListArray

    @cached_property
    def places(self) -> dict[str, int]:
        """Where each word stands; made once in each worker."""
        return {word: i for i, word in enumerate(self.words.to_pylist())}


def word_table(documents: DataFrame, vocabulary: str, max_words: int = TABLE_WORDS) -> WordTable:
    """The ids of the most frequent distinct words: as many levels of frequency as fit whole.

    A level is a quarter of a doubling of the count, so choosing them takes a few hundred
    numbers, and no more than ``max_words`` words reach the driver. Tasks encode them: the driver needs
    neither the tokenizer nor an object for each word, which take more room there than all other stages of a corpus.
    """
    words = (
        documents.select(F.explode(F.regexp_extract_all("text", F.lit(split_pattern(vocabulary)), F.lit(0))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) & (F.length("word") <= TABLE_WORD_CHARS))
        .select("word", F.floor(F.log2("n") * 4).cast("int").alias("level"))
    )
    words = stored(words)
    levels = words.groupBy("level").count().orderBy(F.desc("level")).collect()
    held, least = 0, None
    for level in levels:
        held += level["count"]
        if held > max_words:
            break
        least = level["level"]
    if least is None:
        return WordTable(pa.array([], pa.string()), pa.array([], _IDS))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _ids(_tokenizer(vocabulary), batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["word", "ids"])

    frequent = words.where(F.col("level") >= least).select("word").mapInArrow(encoded, "word string, ids array<int>").toArrow()
    return WordTable(*(frequent.column(name).cast(kind).combine_chunks() for name, kind in (("word", pa.string()), ("ids", _IDS))))


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> Tokenizer:
    """One for all tasks of a worker: each takes tens of megabytes."""
    return Tokenizer.from_str(vocabulary)


def _ids(tokenizer: Tokenizer, words: list[str], at_once: int = 2000) -> pa.ListArray:
    """Token ids of each word; the library's results are large, so only a few are held at once."""
    parts = [pa.array([], _IDS)]
    for at in range(0, len(words), at_once):
        encoded = tokenizer.encode_batch(words[at : at + at_once], add_special_tokens=False)
        parts.append(pa.array([word.ids for word in encoded], _IDS))
    return pa.concat_arrays(parts)


def encode(documents: DataFrame, vocabulary: str, max_words: int = TABLE_WORDS) -> DataFrame:
    """``documents`` with the token ids of each text in ``ids`` (array of int).

    The ids equal those of the tokenizers library without added special tokens; special tokens
    written in a text count as such. A null or empty text gets an empty array. An existing
    column ``ids`` is replaced; repeated rows stay as they are.
    """
    kept = [c for c in documents.columns if c != "ids"]
    row = T.StructType([documents.schema[c] for c in kept])
    schema = T.StructType([T.StructField("row", row), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return encode_into(documents, vocabulary, kept, lambda encoded: encoded, schema, max_words).select("row.*", "ids")


def encode_into(
    documents: DataFrame,
    vocabulary: str,
    keep: list[str],
    finish: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: T.StructType | str,
    max_words: int = TABLE_WORDS,
) -> DataFrame:
    """What ``finish`` makes of the encoded documents, in the worker that encodes them.

    ``finish`` gets batches with ``row`` (a struct of the columns ``keep``) and ``ids`` as in ``encode``, and gives
    batches of ``schema``. Ids that are only looked at never leave the worker, and a task needs no second one.
    """
    table = documents.sparkSession.sparkContext.broadcast(word_table(documents, vocabulary, max_words))
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(split_pattern(vocabulary)), F.lit(0))
    split = small_batches(documents).select(F.struct(*keep).alias("row"), words.alias("words"))
    return split.mapInArrow(lambda batches: finish(_encoded(batches, vocabulary, table.value)), schema)


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: str, table: WordTable) -> Iterator[pa.RecordBatch]:
    tokenizer, places = _tokenizer(vocabulary), table.places
    for batch in (part for whole in batches for part in _parts(whole)):
        words = batch.column(1)
        found = words.flatten().dictionary_encode()
        distinct = found.dictionary.to_pylist()
        place = np.fromiter((places.get(word, -1) for word in distinct), np.int64, len(distinct))
        known, rare = np.flatnonzero(place >= 0), np.flatnonzero(place < 0)
        # Ids of the batch's distinct words: from the table, then those encoded just now.
        ids = pa.concat_arrays([table.ids.take(pa.array(place[known])), _ids(tokenizer, [distinct[i] for i in rare])])
        order = np.empty(len(distinct), np.int64)
        order[np.concatenate([known, rare])] = np.arange(len(distinct))
        by_word = ids.take(pa.array(order[found.indices.to_numpy()]))
        # Word offsets of each text become id offsets.
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        id_bounds = by_word.offsets.to_numpy()[bounds]
        joined = pa.ListArray.from_arrays(pa.array(id_bounds - id_bounds[0], pa.int32()), by_word.flatten())
        yield pa.RecordBatch.from_arrays([batch.column(0), joined], ["row", "ids"])
        # What a batch took is given back before the next one arrives.
        pa.default_memory_pool().release_unused()


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about BATCH_WORDS words; a longer text is a part of its own."""
    ends = batch.column(1).offsets.to_numpy()
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + BATCH_WORDS, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def piece_bytes(vocabulary: str) -> list[bytes]:
    """The bytes that each id stands for, by id."""
    # Byte-level vocabularies write each byte as one printable character: printable Latin-1
    # bytes as themselves, the others in order from U+0100.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    tokenizer = Tokenizer.from_str(vocabulary)
    pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
    return [
        bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode()
        for piece in pieces
    ]


def decoder(vocabulary: str) -> Callable[[pa.ListArray], list[str]]:
    """A function from lists of ids to their texts, special tokens included.

    Bytes that are no valid UTF-8 become U+FFFD; ids outside the vocabulary and nulls stand for
    nothing.
    """
    pieces = pa.array([*piece_bytes(vocabulary), b""], pa.large_binary())
    nothing = len(pieces) - 1

    def texts(lists: pa.ListArray) -> list[str]:
        ids = lists.flatten().fill_null(nothing).to_numpy(zero_copy_only=False)
        found = pieces.take(pa.array(np.where((ids >= 0) & (ids < nothing), ids, nothing)))
        ends = np.frombuffer(found.buffers()[1], np.int64)[: len(found) + 1]
        data = memoryview(found.buffers()[2] or b"")
        bounds = ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()].tolist()
        return [str(data[a:b], "utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    return texts


def decode(encoded: DataFrame, vocabulary: str, column: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ``ids`` stand for in ``column``; see ``decoder``. Null
    ids are no text: an empty one."""
    texts = decoder(vocabulary)
    kept = [c for c in encoded.columns if c != column]
    packed = encoded.select(F.struct(*kept).alias("row"), F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    schema = T.StructType([packed.schema["row"], T.StructField(column, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(texts(batch.column(1)), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["row", column])

    return packed.mapInArrow(run, schema).select("row.*", column)
