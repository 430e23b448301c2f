"""Personal data in texts: fixed rules, and a character tagger for what is written differently.

The tagger is a bidirectional LSTM over characters with a conditional random field on top, written
in numpy. It learns from spans that the rules label in the corpus, some of them rewritten the way
people also write them, and reads the surroundings of digits and at-signs, without which none of these
kinds exists. Overlapping windows are scored apart; their scores are averaged for each character, and
one best path through the whole stretch decides.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketvault.llm.common import small_batches

KINDS = ("email", "ip", "card", "phone")
_PATTERNS = {
    # No match begins inside a run of digits; saying so keeps long runs from being read once for each digit.
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
TRIGGER = r"(?:[0-9@]|[(\[]at[)\]])"
#: Characters of a window, and how far apart windows begin.
WINDOW, STRIDE = 64, 32
#: Characters whose tags are decoded at once.
PART = 4096
#: Windows that the tagger is trained on at most.
SAMPLE_WINDOWS = 3000
CODES, EMBEDDING, HIDDEN = 97, 12, 16
EPOCHS, BATCH, STEP = 16, 100, 0.01
#: A learnt span is reported from this mean probability and length on.
LEAST_PROBABILITY, LEAST_CHARS = 0.9, 7


def _valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match.split(".")))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits[:20]))]
        return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return 8 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, found from their at-signs: a long word
    without one would be read once for each letter."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(done, at + 1))


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the rules' matches in characters, by kind, then start."""
    return [(0, *span) for span in _emails(text)] + [
        (KINDS.index(kind), m.start(), m.end()) for kind, pattern in _PATTERNS.items() for m in pattern.finditer(text) if _valid(kind, m[0])
    ]


def stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text within half a window of a digit or at-sign, also one written (at)."""
    found: list[list[int]] = []
    for match in re.finditer(f"{TRIGGER}+", text):
        start, end = max(0, match.start() - STRIDE), min(len(text), match.end() + STRIDE)
        if found and start <= found[-1][1]:
            found[-1][1] = end
        else:
            found.append([start, end])
    return [(start, end) for start, end in found]


def _codes(text: str) -> np.ndarray:
    """Printable ASCII as 1 to 95, everything else as 96; 0 is left for the outside of a text."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    return np.where((points >= 32) & (points < 127), points - 31, 96)


class Tagger:
    """Scores of the tags (0: none, then KINDS) of each character of a window."""

    def __init__(self) -> None:
        random = np.random.default_rng(0)
        tags = len(KINDS) + 1
        shapes = {"letters": (CODES, EMBEDDING), "out": (2 * HIDDEN, tags), "bias": (tags,), "follow": (tags, tags)}
        for side in "fb":
            shapes |= {f"in_{side}": (EMBEDDING, 4 * HIDDEN), f"own_{side}": (HIDDEN, 4 * HIDDEN), f"gate_{side}": (4 * HIDDEN,)}
        self.weights = {name: random.normal(0, 0.2, shape) for name, shape in shapes.items()}

    def _lstm(self, inputs: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States by time for inputs (time, window, embedding), and what ``_lstm_back`` needs."""
        w = self.weights
        fed = inputs @ w[f"in_{side}"] + w[f"gate_{side}"]
        state = cell = np.zeros((inputs.shape[1], HIDDEN))
        states, steps = np.empty((*inputs.shape[:2], HIDDEN)), []
        for t in range(len(inputs)):
            gates = fed[t] + state @ w[f"own_{side}"]
            opened = 1 / (1 + np.exp(-gates[:, : 3 * HIDDEN]))
            enter, forget, leave = np.split(opened, 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN :])
            before, cell = (state, cell), forget * cell + enter * new
            shown = np.tanh(cell)
            state = states[t] = leave * shown
            steps.append((before, enter, forget, leave, new, shown))
        return states, steps

    def _lstm_back(self, inputs: np.ndarray, steps: list, slopes: np.ndarray, side: str, into: dict) -> np.ndarray:
        w = self.weights[f"own_{side}"]
        gates = np.empty((*inputs.shape[:2], 4 * HIDDEN))
        d_state = d_cell = np.zeros(slopes.shape[1:])
        into[f"own_{side}"] = np.zeros_like(w)
        for t in reversed(range(len(inputs))):
            (state, cell), enter, forget, leave, new, shown = steps[t]
            d_state = d_state + slopes[t]
            d_cell = d_cell + d_state * leave * (1 - shown**2)
            gates[t] = np.concatenate(
                [
                    d_cell * new * enter * (1 - enter),
                    d_cell * cell * forget * (1 - forget),
                    d_state * shown * leave * (1 - leave),
                    d_cell * enter * (1 - new**2),
                ],
                axis=1,
            )
            into[f"own_{side}"] += state.T @ gates[t]
            d_state, d_cell = gates[t] @ w.T, d_cell * forget
        into[f"in_{side}"] = np.einsum("tbe,tbg->eg", inputs, gates)
        into[f"gate_{side}"] = gates.sum((0, 1))
        return gates @ self.weights[f"in_{side}"].T

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Scores (window, character, tag) of windows of codes."""
        inputs = self.weights["letters"][codes.T]
        both = [self._lstm(inputs, "f")[0], self._lstm(inputs[::-1], "b")[0][::-1]]
        return (np.concatenate(both, axis=2) @ self.weights["out"] + self.weights["bias"]).transpose(1, 0, 2)

    def slopes(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean negative log likelihood of the tags."""
        w, into = self.weights, {}
        inputs = w["letters"][codes.T]
        forth, forth_steps = self._lstm(inputs, "f")
        back, back_steps = self._lstm(inputs[::-1], "b")
        states = np.concatenate([forth, back[::-1]], axis=2)
        error, into["follow"] = _crf_slopes(states @ w["out"] + w["bias"], w["follow"], tags.T)
        into["out"] = np.einsum("tbh,tbk->hk", states, error)
        into["bias"] = error.sum((0, 1))
        d_states = error @ w["out"].T
        d_inputs = self._lstm_back(inputs, forth_steps, d_states[..., :HIDDEN], "f", into)
        d_inputs += self._lstm_back(inputs[::-1], back_steps, d_states[::-1, :, HIDDEN:], "b", into)[::-1]
        into["letters"] = np.zeros_like(w["letters"])
        np.add.at(into["letters"], codes.T, d_inputs)
        return into


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _crf_slopes(scores: np.ndarray, follow: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected less observed tags (time, window, tag) and pairs of tags, per window."""
    length, windows, _ = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, length):
        ahead[t] = _sum_exp(ahead[t - 1][:, :, None] + follow, 1) + scores[t]
    for t in reversed(range(length - 1)):
        behind[t] = _sum_exp(follow + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _sum_exp(ahead[-1], 1)
    error = np.exp(ahead + behind - total[None, :, None])
    pairs = np.exp(ahead[:-1, :, :, None] + follow + (scores + behind)[1:, :, None, :] - total[None, :, None, None]).sum((0, 1))
    np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
    error[np.arange(length)[:, None], np.arange(windows), tags] -= 1
    return error / windows, pairs / windows


def best_paths(scores: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """The likeliest tags of sequences (sequence, time, tag) under the transitions."""
    best, origins = scores[:, 0], []
    for t in range(1, scores.shape[1]):
        options = best[:, :, None] + follow
        origins.append(options.argmax(1))
        best = options.max(1) + scores[:, t]
    path = [best.argmax(1)]
    for origin in reversed(origins):
        path.append(np.take_along_axis(origin, path[-1][:, None], 1)[:, 0])
    return np.stack(path[::-1], axis=1)


def respelled(kind: str, match: str, way: int) -> str:
    """A match of the rules as people also write it, in one of several ways that no rule knows."""
    if kind == "email":
        return match.replace("@", (" (at) ", "[at]", " @ ")[way % 3])
    if kind == "ip":
        return match.replace(".", ("[.]", " . ")[way % 2])
    if kind == "card":
        digits = re.sub("[^0-9]", "", match)
        return "./"[way % 2].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    dialled = "00" + match[1:]
    return re.sub("[^0-9]+", "/", dialled) if way % 2 else dialled


def _respelled_window(piece: str, tags: np.ndarray) -> tuple[str, np.ndarray]:
    """A window with all spans that lie inside it spelled another way; the hash of the window says which."""
    way = zlib.crc32(piece.encode("utf-8", "replace")) >> 8
    cuts = [0, *(np.flatnonzero(np.diff(tags)) + 1).tolist(), len(piece)]
    parts = []
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        part, tag = piece[start:end], int(tags[start]) if end > start else 0
        if tag and start and end < len(piece):
            part = respelled(KINDS[tag - 1], part, way)
        parts.append((part, np.full(len(part), tag, np.uint8)))
    return "".join(part for part, _ in parts)[:WINDOW], np.concatenate([own for _, own in parts])[:WINDOW]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows around digits and at-signs with the rules' tags; in every other one, chosen by its hash,
    what the rules found is spelled another way."""
    for batch in batches:
        found, tagged = [], []
        for text in batch.column(0).to_pylist():
            tags = np.zeros(len(text), np.uint8)
            for kind, start, end in rule_spans(text):
                tags[start:end] = kind + 1
            for start, end in stretches(text):
                for at in range(start, max(start + 1, end - STRIDE), STRIDE):
                    piece, own = text[at : at + WINDOW], tags[at : at + WINDOW]
                    if own.any() and zlib.crc32(piece.encode("utf-8", "replace")) % 2:
                        piece, own = _respelled_window(piece, own)
                    found.append(piece)
                    tagged.append(own.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(tagged, pa.binary())], ["piece", "tags"])


def train(documents: DataFrame, sample_windows: int = SAMPLE_WINDOWS) -> Tagger | None:
    """A tagger trained on at most ``sample_windows`` distinct windows of the corpus, the same in
    every run; None if no text has a digit or at-sign."""
    windows = small_batches(documents).where(F.rlike("text", F.lit(TRIGGER))).select("text").mapInArrow(_windows, "piece string, tags binary")
    rows = windows.distinct().orderBy(F.xxhash64("piece"), "piece", "tags").limit(sample_windows).collect()
    if not rows:
        return None
    codes, tags = np.zeros((len(rows), WINDOW), np.int64), np.zeros((len(rows), WINDOW), np.int64)
    for i, row in enumerate(rows):
        codes[i, : len(row["piece"])] = _codes(row["piece"])
        tags[i, : len(row["piece"])] = np.frombuffer(row["tags"], np.uint8)
    tagger, random = Tagger(), np.random.default_rng(1)
    squares = {name: np.zeros_like(w) for name, w in tagger.weights.items()}
    means = {name: np.zeros_like(w) for name, w in tagger.weights.items()}
    steps = 0
    for _ in range(EPOCHS):
        for batch in np.array_split(random.permutation(len(rows)), -(-len(rows) // BATCH)):
            steps += 1
            for name, slope in tagger.slopes(codes[batch], tags[batch]).items():
                means[name] = 0.9 * means[name] + 0.1 * slope
                squares[name] = 0.99 * squares[name] + 0.01 * slope**2
                size = np.sqrt(squares[name] / (1 - 0.99**steps)) + 1e-8
                tagger.weights[name] -= STEP * means[name] / (1 - 0.9**steps) / size
    return tagger


def learnt_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """(kind, start, end) of the spans that the tagger finds in each text."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    parts = []
    for i, text in enumerate(texts):
        for start, end in stretches(text):
            # A long stretch is read in parts that see a window of what surrounds them; a span belongs to the part it begins in.
            for own in range(start, end, PART):
                seen = max(start, own - WINDOW)
                parts.append((i, seen, _codes(text[seen : min(end, own + PART + WINDOW)]), own))
    parts.sort(key=lambda part: len(part[2]))
    at = 0
    while at < len(parts):
        # Parts of like length together, so that little is padded.
        longest = 2 * len(parts[at][2]) + WINDOW
        group = [part for part in parts[at : at + 64] if len(part[2]) <= longest]
        at += len(group)
        length = -(-max(len(codes) for _, _, codes, _ in group) // STRIDE) * STRIDE + STRIDE
        padded = np.zeros((len(group), length), np.int64)
        for row, (_, _, codes, _) in zip(padded, group, strict=True):
            row[: len(codes)] = codes
        scores = np.zeros((len(group), length, len(KINDS) + 1))
        times = np.zeros(length)
        for begin in range(0, length - STRIDE, STRIDE):
            scores[:, begin : begin + WINDOW] += tagger.scores(padded[:, begin : begin + WINDOW])
            times[begin : begin + WINDOW] += 1
        scores /= times[:, None]
        likely = np.exp(scores - _sum_exp(scores, 2)[..., None])
        for (text, start, codes, own), path, chances in zip(group, best_paths(scores, tagger.weights["follow"]), likely, strict=True):
            path = path[: len(codes)]
            cuts = np.flatnonzero(np.diff(path, prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if path[a] and own <= start + a < own + PART and b - a >= LEAST_CHARS and chances[a:b, path[a]].mean() >= LEAST_PROBABILITY:
                    found[text].append((int(path[a]) - 1, start + int(a), start + int(b)))
    return found


def find(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``documents`` with ``spans``: kind, start, end (characters, end exclusive) and learnt.

    All spans of the rules are there; the tagger adds those that overlap none of them. They are
    sorted by kind in the order of KINDS, then by start. Null and empty texts have none, and an
    existing column ``spans`` is replaced. Repeated rows each get their spans.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, learnt: boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        known = [(i, text) for i, text in enumerate(texts) if text]
        learnt = learnt_spans([text for _, text in known], tagger) if tagger else [[] for _ in known]
        found: list[list[dict]] = [[] for _ in texts]
        for (i, text), more in zip(known, learnt, strict=True):
            base = rule_spans(text)
            own = [(*span, True) for span in more if all(span[2] <= start or end <= span[1] for _, start, end in base)]
            for kind, start, end, new in sorted([*((*span, False) for span in base), *own]):
                found[i].append({"kind": KINDS[kind], "start": start, "end": end, "learnt": new})
        return pd.Series(found)

    # Only texts with a digit or at-sign are sent to Python.
    return small_batches(documents).withColumn("spans", spans(F.when(F.rlike("text", F.lit(TRIGGER)), F.col("text"))))
