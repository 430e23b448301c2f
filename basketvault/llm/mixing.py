"""Mixing sources to target weights by Pareto order sampling.

Each source has a target in words. A document first gets the whole copies that are certain; what is
left of its expected copies is its inclusion probability. Documents are ranked by random odds
divided by inclusion odds, and a source takes them in that order until its target is met, so its
share does not depend on luck. Only per-source figures are joined to the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketvault.llm.common import id_key, small_side, stored, text_hash

#: Ranks of a source are first summed in this many steps; only one step's rows are then ordered.
STEPS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sizes`` (one row per source) with weights dealt in turn by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))


def targets(weighted: DataFrame, max_copies: int) -> DataFrame:
    """``target`` words of each source: the total shared by weight, at most ``max_copies`` times
    the source's own words; what a full source leaves is shared among the others by weight.

    ``weighted`` has one row per source: source, source_size, weight.
    """
    most = F.col("source_size") * max_copies
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        # Sources that the current level fills give their excess to the rest.
        full = most <= F.col("weight") * F.lit(level)
        used, open_weight = weighted.agg(
            F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        after = (total - (used or 0)) / open_weight if open_weight else level
        if after <= level:
            return weighted.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(level)))
        level = after


def sized_rows(documents: DataFrame, odds: str | None = None) -> DataFrame:
    """source, row_id, row_hash, size (words; null: 0) and odds of every row, computed once.

    ``odds`` names a column of relative inclusion odds; without it all are equal. Missing odds
    count as zero.
    """
    factor = F.coalesce(F.col(odds).cast("double"), F.lit(0.0)) if odds else F.lit(1.0)
    return stored(documents.select(*_keys(), words_of().alias("size"), factor.alias("odds")))


def _keys() -> list[Column]:
    return [F.col("source"), id_key().alias("row_id"), text_hash().alias("row_hash")]


def _drawn(rows: DataFrame, sources: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """``rows`` with their source's figures, their certain copies and their rank for one more.

    The rank is random odds over inclusion odds, mapped from [0, inf) to [0, 1).
    """
    joined = rows.join(small_side(sources.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    relative = F.when(F.col("mean_odds") > 0, F.col("odds") / F.col("mean_odds")).otherwise(F.lit(0.0))
    chance = F.col("expected") - F.col("certain")
    draw = (F.shiftrightunsigned(F.xxhash64("row_id", "row_hash", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    against, in_favour = draw * (1 - chance), (1 - draw) * chance
    return (
        joined.drop("of")
        .withColumn("expected", F.least(share * relative, F.lit(float(max_copies))))
        .withColumn("certain", F.floor("expected"))
        .withColumn("rank", F.when(chance > 0, against / (against + in_favour)))
        .withColumn("step", F.floor(F.col("rank") * STEPS).cast("int"))
    )


def sampling_plan(
    sized: DataFrame,
    weights: Callable[[DataFrame], DataFrame] = cycled_weights,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """One row per source: source_size, target, and the rank up to which documents are taken.

    ``weights`` adds the column ``weight`` to a table of sources. Words of a source are summed by
    steps of the rank; only the rows of the step in which the target is met are put in order.
    """
    sizes = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.try_divide(F.sum(F.col("size") * F.col("odds")), F.sum("size")).alias("mean_odds"),
    )
    sources = stored(targets(weights(sizes), max_copies))
    drawn = _drawn(sized, sources, max_copies, seed)
    words = drawn.groupBy("source", "step").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("certain")).alias("certain"), F.first("target").alias("target")
    )
    by_source = Window.partitionBy("source")
    met = (
        words.withColumn("left", F.col("target") - F.sum("certain").over(by_source))
        .where("step IS NOT NULL")
        .withColumn("before", F.sum("words").over(by_source.orderBy("step")) - F.col("words"))
        .where("before < left AND left <= before + words")
        .select(F.col("source").alias("of"), F.col("step").alias("cut_step"), "before", "left")
    )
    order = F.struct("rank", "row_id", "row_hash")
    rows = drawn.join(small_side(met), F.col("source").eqNullSafe(F.col("of")) & (F.col("step") == F.col("cut_step")))
    so_far = F.sum("size").over(by_source.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    # The row that crosses the target is taken if that brings the words closer to it.
    taken = F.col("before") + F.coalesce(so_far, F.lit(0)) + F.col("size") / 2 <= F.col("left")
    cuts = (
        rows.withColumn("taken", taken)
        .groupBy("of", "cut_step")
        .agg(F.max(F.when(F.col("taken"), order)).alias("cut"))
    )
    return stored(sources.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))


def take(rows: DataFrame, plan: DataFrame, max_copies: int = 3, seed: int = 0) -> DataFrame:
    """``rows`` (source, row_id, row_hash, odds) with source_size, target and ``copies``.

    A null source is a source of its own; rows that repeat id and text are drawn together. The
    same rows, plan and seed give the same copies.
    """
    within = (F.col("step") < F.col("cut_step")) | (
        (F.col("step") == F.col("cut_step")) & (F.struct("rank", "row_id", "row_hash") <= F.col("cut"))
    )
    one_more = F.when(F.coalesce(within, F.lit(False)), 1).otherwise(0)
    return _drawn(rows, plan, max_copies, seed).withColumn("copies", (F.col("certain") + one_more).cast("int"))


def mixed(documents: DataFrame, max_copies: int = 3, seed: int = 0) -> DataFrame:
    """``documents`` as the mix has them: rows left out are gone, rows taken twice stand twice."""
    plan = sampling_plan(sized_rows(documents), max_copies=max_copies, seed=seed)
    packed = documents.select(*_keys(), F.lit(1.0).alias("odds"), F.struct(*documents.columns).alias("row"))
    repeats = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return take(packed, plan, max_copies, seed).where("copies > 0").select("row", repeats).select("row.*")
