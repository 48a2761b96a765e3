"""Scores documents for toxicity, seeing through disguised spellings.

Words written with digits, signs, gaps or repeated letters are read as a noisy channel: every
character could stand for some letters or for none, and the path through this lattice that a
character model of the corpus finds likeliest is the word meant. Words and their beginnings are
weighted by how surely they mark toxic examples; a logistic curve turns a document's strongest
marks into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestats.llm.components import stored

#: Letters that other characters stand for in disguised words.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b",
    "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
_EDGES = ".,;:!?\"'()[]{}<>%&*#$|~`^=+-_/\\"
_REPEATED = re.compile(r"(.)\1\1")
_SPACED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")
_START, _END = "^", "$"
_PREFIXES = (4, 5, 6)
_CACHED_WORDS = 100_000
_COUNTED_MARKS = 100_000
#: Log-probabilities of the channel: a letter for another character, and none for a character that
#: could be a letter, for one that couldn't, or for a repeated letter.
_SUBSTITUTED, _SKIPPED, _GAP, _REPEAT_SKIPPED = log(0.3), log(1e-6), log(0.3), log(0.5)


@dataclass
class CharacterModel:
    """Interpolated trigrams of the characters of words."""

    counts: dict[str, int]
    letters: int = field(init=False)

    def __post_init__(self):
        self.letters = len({g[-1] for g in self.counts}) + 1
        self.contexts = Counter()
        for gram, n in self.counts.items():
            self.contexts[gram[:-1]] += n
        self._known: dict[tuple[str, str], float] = {}

    def log_p(self, before: str, letter: str) -> float:
        found = self._known.get((before, letter))
        if found is None:
            if len(self._known) >= _CACHED_WORDS:
                self._known.clear()
            found = self._known[before, letter] = self._log_p(before, letter)
        return found

    def _log_p(self, before: str, letter: str) -> float:
        p = 1 / self.letters
        for context in ("", before[-1:], before[-2:]):
            seen = self.contexts.get(context, 0)
            p = (self.counts.get(context + letter, 0) + 5 * p) / (seen + 5)
        return log(p)

    def restore(self, written: str) -> str:
        """The likeliest word behind a disguised one."""
        # The best path to each pair of last letters; a path knows the word so far.
        paths = {_START * 2: (0.0, "")}
        for i, c in enumerate(written):
            options = [(c, 0.0)] if c.isalpha() else [(x, _SUBSTITUTED) for x in STANDS_FOR.get(c, "")]
            if not c.isalpha():
                options.append(("", _SKIPPED if c in STANDS_FOR else _GAP))
            elif i and c == written[i - 1]:
                options.append(("", _REPEAT_SKIPPED))
            reached: dict[str, tuple[float, str]] = {}
            for last, (p, word) in paths.items():
                for letter, channel in options:
                    to = (last + letter)[-2:]
                    q = p + channel + (self.log_p(last, letter) if letter else 0.0)
                    if to not in reached or q > reached[to][0]:
                        reached[to] = (q, word + letter)
            paths = reached
        return max((p + self.log_p(last, _END), word) for last, (p, word) in paths.items())[1]


def disguised(word: str) -> bool:
    return not word.isalpha() and any(c.isalpha() for c in word) or bool(_REPEATED.search(word))


def _marks(word: str) -> list[str]:
    """What a word is known by: itself, and how it begins."""
    return [word, *(_START + word[:n] for n in _PREFIXES if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Character model, weights of marks, and the logistic curve over a document's evidence."""

    characters: CharacterModel
    weights: dict[str, float]
    curve: np.ndarray

    def __post_init__(self):
        self._known: dict[str, float] = {}

    def __getstate__(self):
        return self.characters, self.weights, self.curve

    def __setstate__(self, state):
        self.characters, self.weights, self.curve = state
        self._known = {}

    def _weight(self, written: str) -> float:
        word = written.strip(_EDGES)
        readings = {word}
        if disguised(word):
            readings.add(self.characters.restore(word))
        if written[:1] in STANDS_FOR and written[1:2].isalnum():  # the edge may be a letter
            readings.add(self.characters.restore(written.rstrip(_EDGES)))
        marks = (self.weights.get(m, 0.0) for reading in readings for m in _marks(reading))
        return max(marks, default=0.0)

    def evidence(self, text: str) -> list[float]:
        """The three strongest marks, all together, and the text's length."""
        text = text.lower()
        words = set(text.split())
        words.update(run.replace(" ", "") for run in _SPACED.findall(text))
        known, found = self._known, []
        for word in words:
            weight = known.get(word)
            if weight is None:
                if len(known) >= _CACHED_WORDS:
                    known.clear()
                weight = known[word] = self._weight(word)
            if weight:
                found.append(weight)
        found.sort(reverse=True)
        top = (found + [0.0] * 3)[:3]
        return [1.0, *top, log1p(sum(found)), log1p(len(words))]

    def score(self, text: str | None) -> float:
        z = float(np.dot(self.curve, self.evidence(text or "")))
        return 1 / (1 + exp(-max(-30.0, min(30.0, z))))


def _weights(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Cautious log-odds of each mark: the lower end of what its counts allow."""
    weights = {}
    for mark, bad, good in counts:
        odds = log((bad + 0.5) / (toxic + 1)) - log((good + 0.5) / (clean + 1))
        weight = odds - 1.5 * (1 / (bad + 0.5) + 1 / (good + 0.5) / 4) ** 0.5
        if weight > 0.5:
            weights[mark] = weight
    return weights


def _newton_terms(x: np.ndarray, y: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """What examples add to the second derivatives and, in the last column, to the gradient."""
    p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
    return np.column_stack(((x.T * (p * (1 - p) + 1e-9)) @ x, x.T @ (y - p)))


def _fit_curve(seen: DataFrame, blank: int) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method.

    `seen` has the evidence and toxic of each example; `blank` clean ones without words are added.
    Only sums leave the tasks.
    """
    curve = np.zeros(6)
    penalty = np.array([1e-3, *[0.1] * 5])
    empty = np.eye(1, 6)
    for _ in range(30):

        def add_up(batches: Iterator[pa.RecordBatch], curve: np.ndarray = curve) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((6, 7))
            for batch in batches:
                x = batch["evidence"].flatten().to_numpy().reshape(-1, 6)
                sums += _newton_terms(x, batch["toxic"].to_numpy(), curve)
            yield pa.RecordBatch.from_arrays([pa.array([sums.ravel().tolist()])], ["sums"])

        parts = seen.mapInArrow(add_up, "sums array<double>").toArrow()["sums"].to_pylist()
        sums = np.sum(parts, axis=0).reshape(6, 7) + blank * _newton_terms(empty, np.zeros(1), curve)
        step = np.linalg.solve(sums[:, :6] + np.diag(penalty), sums[:, 6] - penalty * curve)
        curve = curve + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return curve


def _with_listed_ids(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Leaves out most documents whose doc_id isn't listed, before anything is moved.

    Hashed ids are marked in a row of bits that every task gets: 16 for each listed id, up to 16 MB.
    """
    size = 1 << min(27, max(10, (16 * listed.count()).bit_length()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(size))
    marked = listed.select(place.alias("place")).groupBy(F.expr("place DIV 8").alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, CAST(place % 8 AS INT))")).alias("bits")
    )
    rows = marked.select(F.col("byte").cast("int"), F.col("bits").cast("short")).toArrow()
    bits = np.zeros(size // 8, np.uint8)
    bits[rows["byte"].to_numpy()] = rows["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["place"].to_numpy()
            found = shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1
            yield batch.drop_columns("place").filter(pa.array(found.astype(bool)))

    return docs.where("doc_id IS NOT NULL").withColumn("place", place).mapInArrow(keep, docs.schema)


def train_toxicity(docs: DataFrame, labels: DataFrame, min_docs: int = 3) -> ToxicityModel:
    """Learns from all labelled documents.

    `labels` has doc_id and toxic (1 or 0); rows with a null, and repeated ones, don't count. Marks
    need `min_docs` toxic examples. The curve is fitted to documents whose half of the examples
    didn't give the weights. Without examples of both kinds, every score is 0.
    """
    docs = docs.select("doc_id", "text")
    judged = (
        labels.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
        .where("toxic IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    # Stored, as they are read twice and the join moves the texts. Labels are never broadcast: they
    # grow with the documents.
    examples = _with_listed_ids(docs, judged).join(judged.hint("merge"), "doc_id").select(
        "text", "toxic", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half")
    )
    examples = stored(examples, "toxicity_examples")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks: list[Counter] = [Counter() for _ in range(4)]
        plain: set[str] = set()

        def out(kind: int, counts: Counter) -> pa.RecordBatch:
            columns = [
                pa.array([kind] * len(counts), pa.int32()),
                pa.array(counts.keys(), pa.string()),
                pa.array(counts.values(), pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["kind", "mark", "n"])

        for batch in batches:
            for text, toxic, half in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = {w.strip(_EDGES) for w in (text or "").lower().split()}
                plain.update(w for w in words if w.isalpha())
                marks[2 * half + toxic].update({m for w in words for m in _marks(w)})
                marks[2 * half + toxic]["\n"] += 1  # counts the documents
                if len(marks[2 * half + toxic]) > _COUNTED_MARKS:  # counts may go out in parts
                    yield out(2 * half + toxic, marks[2 * half + toxic])
                    marks[2 * half + toxic] = Counter()
        grams: Counter = Counter()
        for word in plain:
            padded = _START * 2 + word + _END
            grams.update(padded[i - n : i + 1] for i in range(2, len(padded)) for n in range(3))
        for kind, counts in enumerate([*marks, grams]):
            yield out(kind, counts)

    counted = examples.mapInArrow(count, "kind int, mark string, n long").groupBy("mark").agg(
        *(F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(5))
    )
    # Only marks that can get a weight, and the character counts, which an alphabet bounds.
    bad, good = F.col("n1") + F.col("n3"), F.col("n0") + F.col("n2")
    wanted = (bad >= min_docs) & (bad > good / 4) | (F.col("mark") == "\n") | (F.col("n4") > 0)
    rows = counted.where(wanted).toArrow().to_pydict()
    table = list(zip(*(rows[c] for c in ("mark", "n0", "n1", "n2", "n3", "n4")), strict=True))
    characters = CharacterModel({m: n for m, *_, n in table if n})
    totals = next((r[1:5] for r in table if r[0] == "\n"), (0, 0, 0, 0))
    marks = [r for r in table if r[0] != "\n"]
    if not (totals[1] + totals[3] and totals[0] + totals[2]):
        return ToxicityModel(characters, {}, np.array([-30.0, 0, 0, 0, 0, 0]))
    halves = [
        _weights([(m[0], m[2 + 2 * h], m[1 + 2 * h]) for m in marks], totals[1 + 2 * h], totals[2 * h])
        for h in (0, 1)
    ]
    judges = [ToxicityModel(characters, weights, np.zeros(6)) for weights in reversed(halves)]
    shared = docs.sparkSession.sparkContext.broadcast(judges)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            found = [shared.value[h].evidence(t or "") for t, _, h in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.float64())), batch[1]], ["evidence", "toxic"]
            )

    seen = stored(examples.mapInArrow(weigh, "evidence array<double>, toxic int"), "toxicity_evidence")
    # Empty texts are clean: they count as a tenth of the examples.
    curve = _fit_curve(seen, sum(totals) // 10 + 1)
    whole = _weights(
        [(m[0], m[2] + m[4], m[1] + m[3]) for m in marks],
        totals[1] + totals[3],
        totals[0] + totals[2],
    )
    return ToxicityModel(characters, whole, curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds `score`, from 0 to 1, to every row; only the text counts.

    Null texts score as empty ones; all rows and other columns stay as they are, but for a column
    named score, which is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text) for text in batch[at].to_pylist()]
            yield batch.append_column("score", pa.array(scores, pa.float64()))

    schema = T.StructType([*docs.schema, T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(score, schema)
