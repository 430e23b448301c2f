"""Training conversations out of trees of replies.

Each message names the one it answers. Self-joins that double the distance in every round find all
ancestors of the last messages, so a thread of a thousand replies takes ten rounds and no row ever holds a
whole path. The branches of each tree are ranked by the mean score of their messages, and each chosen one
is written as one conversation with a mask over the texts to learn. Only ids and scores take part in
the rounds; texts are joined to the chosen paths at the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketvault.llm.common import stored


@dataclass(frozen=True)
class Template:
    """How turns are written: ``start``, role, line feed, text, ``end``, line feed.

    ``controls`` are the strings that tokenizers read as special tokens. Inside a text, a backslash after
    their first character makes them plain; one more backslash is added where some stand there already,
    so every text can be read back.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learnt_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        firsts = {c[0] for c in self.controls}
        if not {self.start, self.end} <= set(self.controls) or any(firsts & set(c[1:]) for c in self.controls):
            raise ValueError("controls must include start and end, and begin with characters not used inside them")

    def _place(self) -> tuple[str, str]:
        """Patterns of a control string's first character and of what follows it."""
        firsts = "".join(sorted({"\\" + c[0] for c in self.controls}))
        rests = "|".join(re.sub(r"(\W)", r"\\\1", c[1:]) for c in self.controls)
        return f"([{firsts}])", f"(?={rests})"

    def escape(self, text: Column) -> Column:
        first, rest = self._place()
        return F.regexp_replace(text, rf"{first}(\\*){rest}", r"$1$2\\")

    def unescape(self, text: str) -> str:
        first, rest = self._place()
        return re.sub(rf"{first}(\\*)\\{rest}", r"\1\2", text)


CHAT = Template()


def ancestors(replies: DataFrame) -> list[DataFrame]:
    """For k = 0, 1, ...: which message lies 2**k replies above each (``message_id``, ``up``), as far as
    there is one. Raises ValueError where replies answer each other in a circle."""
    jumps = [stored(replies)]
    total = jumps[0].count()
    while not jumps[-1].isEmpty():
        if 2 ** (len(jumps) - 1) > total:
            raise ValueError("some messages answer each other in a circle")
        above = jumps[-1].select(F.col("message_id").alias("up"), F.col("up").alias("higher"))
        jumps.append(stored(jumps[-1].join(above, "up").select("message_id", F.col("higher").alias("up"))))
    return jumps[:-1]


def branches(messages: DataFrame) -> DataFrame:
    """All paths from a first message to a last one: ``leaf_id`` names the path; one row for each
    ``message_id`` on it, with its ``distance`` from the leaf and its ``score``."""
    links = messages.where(F.col("message_id").isNotNull()).groupBy("message_id").agg(F.min(F.struct("parent_id", "score")).alias("link"))
    links = stored(links.select("message_id", "link.*"))
    replies = links.select("message_id", F.col("parent_id").alias("up")).join(links.select(F.col("message_id").alias("up")), "up")
    jumps = ancestors(replies.select("message_id", "up"))
    leaves = links.select("message_id")
    if jumps:
        leaves = leaves.join(jumps[0].select(F.col("up").alias("message_id")), "message_id", "left_anti")
    parts = [stored(leaves.select(F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("distance")))]
    for k, jump in enumerate(jumps):
        known = reduce(DataFrame.union, parts)
        parts.append(stored(known.join(jump, "message_id").select("leaf_id", F.col("up").alias("message_id"), F.col("distance") + 2**k)))
    scores = links.select("message_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    return reduce(DataFrame.union, parts).join(scores, "message_id")


def conversations(messages: DataFrame, per_tree: int = 1, template: Template = CHAT) -> DataFrame:
    """The ``per_tree`` best branches of each tree of ``messages``, each written as one conversation.

    ``messages`` has message_id and parent_id (of one type that can be compared), role, text and score;
    other columns are ignored. A message whose parent is null or missing begins a tree. A null score counts
    0, a null text or role is empty. Of rows with one message_id, the smallest (by parent_id, score, role, text) counts;
    rows without one are left out, as nothing can name them. Branches of equal score rank by the leaf's id.

    Returns root_id, leaf_id, score, rank, n_turns, conversation, and loss: start and length (in code points)
    of each text of ``template.learnt_roles`` within the conversation.
    """
    steps = branches(messages)
    paths = steps.groupBy("leaf_id").agg(
        F.avg("score").alias("score"), F.max("distance").alias("depth"), F.max_by("message_id", "distance").alias("root_id")
    )
    best = Window.partitionBy("root_id").orderBy(F.desc("score"), "leaf_id")
    chosen = paths.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_tree)
    texts = (
        messages.where(F.col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(F.min(F.struct("parent_id", "score", "role", "text")).alias("message"))
        .select("message_id", F.coalesce("message.role", F.lit("")).alias("role"), F.coalesce("message.text", F.lit("")).alias("text"))
    )
    places = chosen.join(steps.select("leaf_id", "message_id", "distance"), "leaf_id")
    return _written(places.join(texts, "message_id"), template)


def _written(turns: DataFrame, template: Template) -> DataFrame:
    head = F.concat(F.lit(template.start), F.url_encode("role"), F.lit("\n"))
    turns = turns.select(
        "root_id", "leaf_id", "score", "rank", "distance", F.col("role").isin(*template.learnt_roles).alias("learnt"),
        head.alias("head"), template.escape(F.col("text")).alias("body"),
    ).withColumn("turn", F.concat("head", "body", F.lit(f"{template.end}\n")))
    so_far = Window.partitionBy("leaf_id").orderBy(F.desc("distance")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(so_far), F.lit(0)) + F.length("head")
    placed = turns.select(
        "root_id", "leaf_id", "score", "rank", (-F.col("distance")).alias("place"), "turn",
        F.when(F.col("learnt"), F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))).alias("loss"),
    )
    return (
        placed.groupBy("leaf_id")
        .agg(
            *[F.first(c).alias(c) for c in ("root_id", "score", "rank")],
            F.count(F.lit(1)).alias("n_turns"),
            F.array_sort(F.collect_list(F.struct("place", "turn", "loss"))).alias("turns"),
        )
        .select(
            "root_id", "leaf_id", "score", "rank", "n_turns", F.array_join("turns.turn", "").alias("conversation"),
            F.filter("turns.loss", lambda x: x.isNotNull()).alias("loss"),
        )
    )


def thread(rows: DataFrame, conversation: str, order: Iterable[str]) -> DataFrame:
    """``rows`` (role, text) of flat conversations as messages that each answer the one before.

    Rows follow ``order``, then role and text; repeated rows stay. ``message_id`` and ``parent_id`` hold the
    conversation's id, which may be null, and a position.
    """
    place = F.row_number().over(Window.partitionBy(conversation).orderBy(*order, "role", "text"))
    placed = rows.select(conversation, "role", "text", place.alias("place"))
    above = F.when(F.col("place") > 1, F.struct(conversation, (F.col("place") - 1).alias("place")))
    return placed.select(
        F.struct(conversation, "place").alias("message_id"), above.alias("parent_id"), "role", "text", F.lit(0.0).alias("score")
    )


def read_back(template: Template = CHAT):
    """A function of the columns conversation and loss: the ``turns`` (role, text) written in the
    conversation and the ``learnt`` texts under its mask, all as they were before escaping."""
    from urllib.parse import unquote_plus

    @F.pandas_udf("turns array<struct<role: string, text: string>>, learnt array<string>")
    def read(conversations: pd.Series, losses: pd.Series) -> pd.DataFrame:
        def turns(conversation: str) -> list[dict]:
            parts = [t[len(template.start) :].split("\n", 1) for t in conversation.split(f"{template.end}\n")[:-1]]
            return [{"role": unquote_plus(role), "text": template.unescape(text)} for role, text in parts]

        def learnt(conversation: str, loss) -> list[str]:
            return [template.unescape(conversation[x["start"] : x["start"] + x["length"]]) for x in loss]

        return pd.DataFrame({
            "turns": [turns(c) for c in conversations],
            "learnt": [learnt(c, x) for c, x in zip(conversations, losses, strict=True)],
        })

    return read
