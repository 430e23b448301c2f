"""Document fingerprints from spot signatures.

Common words (articles, prepositions, auxiliaries) are anchors: they are frequent in running text and
rare in menus and lists. Each anchor followed by a chain of content words is a signature, and the set
of a text's signatures is its fingerprint. Two sets whose sizes alone rule out a likeness are told
apart without being compared. All of it is built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketvault.llm.common import id_key, small_side, stored, text_hash

#: Anchors: the most common function words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au avec dans de des du en est et la le les par pas pour que qui sur un une "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "al como con del el es las los no por se su una y"
).split()
#: Content words in a chain.
CHAIN = 2
#: Rows that one range of ids holds on average while neighbours are looked up.
RANGE_ROWS = 5_000
#: Ranges at most; beyond that, each holds more rows.
MAX_RANGES = 10_000


def with_signatures(texts: DataFrame, text: str, column: str) -> DataFrame:
    """``texts`` with the set of signatures of column ``text``, as sorted 64-bit hashes.

    Words are split at white space and lower-cased. A content word is taken together with the
    common words right before it; one that has any begins a signature, which ends with the next
    ``CHAIN - 1`` content words. A text without signatures has one, the hash of itself, so that only
    equal ones are alike.
    """
    common = "|".join(sorted(set(ANCHORS), key=lambda word: (-len(word), word)))
    # A run of anchors, each ended by white space, and the word after it.
    spot = F.lit(rf"(?<!\S)(?:(?:{common}) +)*+[^ ]+")
    plain = F.lower(text)
    for blank in "\n\r\t":
        plain = F.replace(plain, F.lit(blank), F.lit(" "))
    chains = F.transform("_spots", lambda spot: F.when(F.contains(spot, F.lit(" ")), spot))
    for word in range(1, CHAIN):
        later = F.slice("_spots", word + 1, F.greatest(F.size("_spots"), F.lit(1)))
        chains = F.zip_with(
            chains, later, lambda chain, next_: F.when(chain.isNotNull(), F.concat_ws(" ", chain, F.substring_index(next_, " ", -1)))
        )
    hashes = F.transform(F.array_compact(chains), lambda chain: F.xxhash64(chain))
    return (
        texts.withColumn("_spots", F.regexp_extract_all(plain, spot, F.lit(0)))
        .withColumn(column, F.array_sort(F.array_distinct(hashes)))
        .withColumn(column, F.when(F.size(column) > 0, F.col(column)).otherwise(F.array(F.xxhash64(text))))
        .drop("_spots")
    )


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """The Jaccard coefficient of two sets; zero, without comparing them, if their sizes leave no
    room for ``least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(a == b, 1.0).when(small < least * large, 0.0).otherwise(shared / (small + large - shared))


def fingerprint(signatures: str) -> Column:
    """One string for a set of signatures, equal for equal sets."""
    return F.md5(F.array_join(F.col(signatures).cast("array<string>"), ",").cast("binary"))


def similar(signed: DataFrame, least: float = 0.8) -> DataFrame:
    """All pairs of different fingerprints whose signature sets are at least ``least`` alike: fingerprint_a <
    fingerprint_b and their ``likeness``.

    ``signed`` has ``signatures``, as from ``with_signatures``; texts with equal sets share a fingerprint and count once. Sets
    are dealt into partitions by length, so wide that alike ones lie in the same or in neighbouring ones. Within
    these, two sets can only be alike if they share one of their rarest signatures, which are joined;
    the pairs found are compared in full.
    """
    sets = stored(signed.select(fingerprint("signatures").alias("set"), "signatures").dropDuplicates(["set"]))
    entries = sets.select("set", F.size("signatures").alias("size"), F.explode("signatures").alias("signature"))
    counts = entries.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Signatures of one set alone join nothing, but they take their places among the rarest.
    by_rarity = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "signature")))
    rarest = F.slice("ordered", 1, (F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1).cast("int"))
    length = F.floor(F.log(F.col("size").cast("double")) / (-math.log(least) * (1 + 1e-9)))
    keys = (
        entries.join(counts, "signature", "left").groupBy("set", "size").agg(by_rarity.alias("ordered"))
        .select("set", "size", length.alias("part"), F.explode(rarest).alias("rare")).where("rare.n > 1")
        .select("set", "size", "part", "rare.signature")
    )
    shorter = keys.select(F.col("set").alias("other"), F.col("size").alias("other_size"), "part", "signature")
    shorter = shorter.withColumn("up", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("part", F.col("part") + F.col("up"))
    fits = F.least("size", "other_size") >= F.greatest("size", "other_size") * least - 1e-9
    found = keys.join(shorter, ["part", "signature"]).where(fits & ((F.col("up") == 1) | (F.col("set") < F.col("other"))))
    pairs = found.select(F.least("set", "other").alias("fingerprint_a"), F.greatest("set", "other").alias("fingerprint_b")).distinct()
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set").alias(f"fingerprint_{side}"), F.col("signatures").alias(f"signatures_{side}")), f"fingerprint_{side}")
    alike = likeness(F.col("signatures_a"), F.col("signatures_b"), least)
    return pairs.select("fingerprint_a", "fingerprint_b", alike.alias("likeness")).where(F.col("likeness") >= least)


def _place(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` the value reaches. They are looked up block by block."""
    size = math.isqrt(len(cuts)) + 1
    blocks = [cuts[i : i + size] for i in range(0, len(cuts), size)]
    if not blocks:
        return F.lit(0)

    def reached(values: Column) -> Column:
        return F.size(F.filter(values, lambda cut: cut <= value))

    block = reached(F.array(*[F.lit(b[0]) for b in blocks]))
    within = reached(F.element_at(F.array(*[F.array(*map(F.lit, b)) for b in blocks]), F.greatest(block, F.lit(1))))
    return F.when(block == 0, 0).otherwise((block - 1) * size + within)


def with_next(documents: DataFrame) -> DataFrame:
    """Every row as doc_id, text and signatures, with those of the next row by falling doc_id.

    After the last comes the first; a missing id sorts last, and repeated ids are ordered by text.
    Texts move once: to the range of ids that they lie in. The greatest row of each range also goes
    to the range above, whose last row it follows.
    """
    rows = documents.select(
        "doc_id", id_key().alias("row_id"), text_hash().alias("row_hash"), F.coalesce("text", F.lit("")).alias("text")
    )
    ranges = min(max(1, documents.count() // RANGE_ROWS), MAX_RANGES)
    shares = [i / ranges for i in range(1, ranges)]
    cuts = rows.agg(F.percentile_approx("row_id", shares, 10 * ranges)).first()[0] if shares else []
    place = _place(F.col("row_id"), sorted(set(cuts or [])))
    heads = (
        rows.groupBy(place.alias("range"))
        .agg(F.max(F.struct("row_id", "row_hash")).alias("head"))
        .select(
            "head.*",
            F.coalesce(
                F.lead("range").over(Window.orderBy("range")), F.min("range").over(Window.partitionBy(F.lit(0)))
            ).alias("above"),
        )
    )
    own = F.struct(place.alias("range"), F.lit(False).alias("guest"))
    guest = F.when(F.col("above").isNotNull(), F.struct(F.col("above").alias("range"), F.lit(True).alias("guest")))
    dealt = (
        rows.join(small_side(stored(heads)), ["row_id", "row_hash"], "left")
        .withColumn("to", F.explode(F.array_compact(F.array(own, guest))))
        .select("doc_id", "row_id", "row_hash", "text", "to.*")
        .repartition("range")
    )
    order = Window.partitionBy("range").orderBy("guest", F.desc("row_id"), F.desc("row_hash"))
    signed = with_signatures(dealt, "text", "signatures")
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in ("text", "signatures")]
    return signed.select("doc_id", "text", "signatures", "guest", *following).where("NOT guest").drop("guest")


def compare_edited(documents: DataFrame) -> DataFrame:
    """How the fingerprints of each document bear a change: doc_id, text, edited (the text with its
    last third replaced by the beginning of the next document), signatures, edited_signatures,
    near_edited and near_next (Jaccard). A null text is empty; repeated rows follow each other."""
    characters = F.length("text")
    third = F.floor(characters / 3).cast("int")
    edited = F.concat(F.substring("text", 1, characters - third), F.substring("next_text", 1, third))
    return (
        with_signatures(with_next(documents).withColumn("edited", edited), "edited", "edited_signatures")
        .withColumn("near_edited", likeness(F.col("signatures"), F.col("edited_signatures")))
        .withColumn("near_next", likeness(F.col("signatures"), F.col("next_signatures")))
        .drop("next_text", "next_signatures")
    )
