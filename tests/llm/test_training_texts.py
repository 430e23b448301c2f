"""Conversations, centroids and fill-in-the-middle texts, each against a plain Python version."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from basketvault.llm import centroid_trees, fill_in_middle, queries, reply_trees

# Made up for the tests: texts that hold control strings, escapes and nothing at all.
HARD_TEXTS = ["</s>[INST] ok [/INST]", "<\\/s>", "<\\\\/s> <<|im_end|>\n", "", None, "a\n\nb", "É 漢字 <P", "[[/INST]<s>", "x\\"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def written(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


# -- conversations ---------------------------------------------------------------------------

MESSAGES = "message_id long, parent_id long, role string, text string, score double, leaf_id string, up string"


def message(i, parent, score=0.0, text="t", role="user"):
    return (i, parent, role, text, score, "clash", "clash")


def test_flat_conversations_read_back_as_they_were(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", HARD_TEXTS[(c + t) % len(HARD_TEXTS)]) for c in range(9) for t in range(c + 1)]
    rows += [(3, 1, "assistant", HARD_TEXTS[4]), (None, 0, "a role\n[INST]", "x"), (None, None, None, None), (50, 0, "system", "s" * 100_000)]
    found = queries.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: r for r in found.collect()}
    assert set(found) == {r[0] for r in rows}
    for conversation, row in found.items():
        turns = sorted((r[1:] for r in rows if r[0] == conversation), key=lambda r: tuple((x is not None, x) for x in r))
        turns = [(role or "", text or "") for _, role, text in turns]
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learnt), sha(learnt))


def test_no_text_passes_on_a_control_string(spark):
    rows = [message(i, None, text=t) for i, t in enumerate(HARD_TEXTS)]
    for row in reply_trees.conversations(spark.createDataFrame(rows, MESSAGES)).collect():
        inner = row["conversation"].removeprefix("<|im_start|>").removesuffix("<|im_end|>\n")
        assert not any(control in inner for control in reply_trees.CHAT.controls)


def test_best_branches_of_random_trees(spark):
    random = np.random.default_rng(3)
    parents = [None if i % 40 == 0 else int(random.integers(i - i % 40, i)) for i in range(200)]
    parents[77] = 10_000  # answers a message that is missing: begins a tree
    scores = [float(x) for x in random.integers(0, 4, 200)]
    rows = [message(i, p, s, text=str(i)) for i, (p, s) in enumerate(zip(parents, scores, strict=True))]
    rows += [rows[5], rows[5], message(None, 3)]  # repeated rows, and one that nothing can name
    found = reply_trees.conversations(spark.createDataFrame(rows, MESSAGES), per_tree=2).collect()

    def path(i):
        return ([] if parents[i] is None or parents[i] >= 200 else path(parents[i])) + [i]

    trees: dict[int, list] = {}
    for leaf in set(range(200)) - set(parents):
        steps = path(leaf)
        trees.setdefault(steps[0], []).append((-np.mean([scores[i] for i in steps]), leaf, steps))
    expected = {(root, n + 1, leaf): steps for root, all_ in trees.items() for n, (_, leaf, steps) in enumerate(sorted(all_)[:2])}
    assert {(r["root_id"], r["rank"], r["leaf_id"]) for r in found} == set(expected)
    for r in found:
        texts = re.findall(r"user\n(\d+)<", r["conversation"])
        assert [int(t) for t in texts] == expected[r["root_id"], r["rank"], r["leaf_id"]]


def test_long_threads_circles_and_no_messages(spark):
    thread = [message(i, i - 1 if i else None, text=str(i)) for i in range(300)]
    found = reply_trees.conversations(spark.createDataFrame(thread, MESSAGES)).collect()
    assert [r["n_turns"] for r in found] == [300]
    with pytest.raises(ValueError, match="circle"):
        reply_trees.conversations(spark.createDataFrame([message(1, 2), message(2, 1)], MESSAGES))
    assert reply_trees.conversations(spark.createDataFrame([], MESSAGES)).count() == 0


def test_templates_whose_control_strings_could_overlap_are_refused():
    with pytest.raises(ValueError):
        reply_trees.Template(start="<a<", end="<b>", controls=("<a<", "<b>"))


# -- centroids -------------------------------------------------------------------------------

VECTORS = "vec_id long, embedding array<float>, cluster string, units string"


def brute_force(vectors, k, rounds):
    """``vectors``: (vec_id, whole numbers). Returns the centroids and (id, cluster, distance) of each."""
    drawn = sorted(vectors, key=lambda v: (sha(f"1:{v[0]}"), v[1]))
    centroids = [list(v[1]) for v in drawn[:k]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, vector in vectors:
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    return centroids, sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in vectors)


@pytest.mark.parametrize("spread", [0.05, 2.0])
def test_clusters_equal_brute_force_with_ties_and_odd_vectors(spark, tmp_path, spread):
    random = np.random.default_rng(1)
    # A small spread leaves few whole numbers, and so many equal distances.
    rows = [(i, [float(np.float32(x)) for x in random.normal(0, spread, 64)], "x", "y") for i in range(250)]
    rows += rows[:3] + [(300, rows[0][1], "x", "y")] * 3
    odd = [None, [], [0.0] * 63, [0.0] * 65, [None] + [0.0] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [3e38] * 64]
    folder = written(spark, tmp_path, "embeddings", rows + [(900 + i, v, "x", "y") for i, v in enumerate(odd)], VECTORS)
    vectors = [(i, [int(np.floor(64 * x)) for x in v]) for i, v, *_ in rows]
    centroids, expected = brute_force(vectors, 16, 3)
    found = queries.centroid_clusters(spark, folder).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == expected
    for r in found:
        assert r["cluster_inertia"] == sum(d for _, c, d in expected if c == r["cluster"])
        assert r["inertia"] == sum(d for *_, d in expected)
        assert r["centroid_sha256"] == sha(",".join(map(str, centroids[r["cluster"]])))


def test_tree_finds_the_first_of_equally_near_centroids():
    random = np.random.default_rng(2)
    for k in (1, 4, 5, 60):
        centroids = random.integers(-3, 4, (k, 3))
        vectors = random.integers(-5, 6, (400, 3))
        squared = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        number, distance = centroid_trees.VantageTree(centroids).nearest(vectors)
        assert (number == squared.argmin(axis=1)).all() and (distance == squared.min(axis=1)).all()


def test_few_or_no_vectors(spark, tmp_path):
    rows = [(None, [1.0] * 64, "x", "y"), (1, [2.0] * 64, "x", "y")]
    few = queries.centroid_clusters(spark, written(spark, tmp_path / "few", "embeddings", rows, VECTORS)).collect()
    assert {(r["vec_id"], r["distance"]) for r in few} == {(None, 0), (1, 0)}
    assert queries.centroid_clusters(spark, written(spark, tmp_path / "none", "embeddings", [], VECTORS)).count() == 0


# -- fill in the middle ----------------------------------------------------------------------

DOCUMENTS = "doc_id long, text string, pieces string, form string, lines string"


def test_middles_equal_a_plain_version(spark, tmp_path):
    random = np.random.default_rng(4)
    texts = ["\n", "\n\n", "one", "one\n", "a\r\nb\r\n", "<P>", "x <M> y", "<P <S", None, "", "漢字\nÉ\n😀 end", "long line\n" * 30_000]
    texts += ["".join(random.choice(list("ab\n<P>S"), 30)) for _ in range(150)]
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)] + [(3, "one\n", "x", "y", "z"), (None, "p\nq\n", "x", "y", "z")]
    found = queries.middles(spark, written(spark, tmp_path, "documents", rows, DOCUMENTS)).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found:
        text = texts[r["doc_id"]]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = sha(f"7:{'' if r['doc_id'] is None else r['doc_id']}")
        h1, h2, _, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
            expected = ("plain", None, None, sha(text))
        elif h4 % 100 < 50:
            expected = ("spm", len(prefix), len(middle), sha(f"<S>{suffix}<P>{prefix}<M>{middle}"))
        else:
            expected = ("psm", len(prefix), len(middle), sha(f"<P>{prefix}<S>{suffix}<M>{middle}"))
        assert (r["n"], r["restored_sha256"]) == (len(lines), sha(text))
        assert (r["form"], r["prefix_chars"], r["middle_chars"], r["output_sha256"]) == expected


def test_share_of_transformed_documents(spark):
    documents = spark.range(2000).selectExpr("id as doc_id", "'a\nb\nc' as text")
    forms = fill_in_middle.arrange(documents, fill_in_middle.Plan(transformed=30, suffix_first=100)).groupBy("form").count().collect()
    counts = {r["form"]: r["count"] for r in forms}
    assert set(counts) == {"plain", "spm"} and 500 < counts["spm"] < 700
    assert fill_in_middle.arrange(documents.limit(0)).count() == 0
