"""Periodic runs of words in documents, by recompression.

All texts of a batch become one sequence, which is compressed until hardly anything is left:
repeats of one symbol become a block, then neighbours become pairs, in turn. Equal stretches of
words are compressed alike but for their ends, so the resulting grammar tells in few steps how far
two places of the sequence agree. A run with period p covers two neighbouring multiples of p;
extending all such pairs of places both ways finds every run with its exact ends.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cyclestats.llm.words import mix

#: Words that are compressed together, unless a single text has more.
BATCH_WORDS = 1 << 17
#: Places of a text whose pairs are looked at together.
STRETCH = 1 << 16

_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


class Grammar:
    """A run-length grammar of a sequence whose first and last symbols occur only there.

    The nodes of all levels are numbered through: node i < len(sequence) is the i-th symbol, and
    the children of node x are first_child[x] to first_child[x + 1] - 1.
    """

    def __init__(self, sequence: np.ndarray):
        level, start, fresh = sequence, 0, int(sequence.max()) + 1
        symbols, first_children, parents, in_block = [level], [np.zeros(len(level), np.int64)], [], []
        for turn in count():
            if len(level) <= 3:
                break
            blocks = turn % 2 == 0
            if blocks:
                begins = np.append(True, level[1:] != level[:-1])
            else:
                # A symbol is the left or the right half of pairs; each turn decides anew.
                left = mix(level.astype(np.uint64) ^ np.uint64(turn << 40)) >> np.uint64(63) == 0
                begins = np.append(True, ~left[:-1] | left[1:])
            heads = np.flatnonzero(begins)
            if len(heads) == len(level):
                continue
            sizes = np.diff(np.append(heads, len(level)))
            above, several = level[heads], np.flatnonzero(sizes > 1)
            other = sizes[several] if blocks else level[heads[several] + 1]
            _, names = np.unique(above[several] * (fresh + len(level)) + other, return_inverse=True)
            above[several] = fresh + names
            fresh += len(names)
            parents.append(np.cumsum(begins) - 1 + start + len(level))
            in_block.append(np.full(len(level), blocks))
            first_children.append(heads + start)
            symbols.append(above)
            start += len(level)
            level = above
        parents.append(np.full(len(level), -1))
        in_block.append(np.zeros(len(level), bool))
        self.size = len(sequence)
        self.symbol = np.concatenate(symbols).astype(np.int32)
        self.parent = np.concatenate(parents).astype(np.int32)
        self.first_child = np.append(np.concatenate(first_children), start).astype(np.int32)
        self.in_block = np.concatenate(in_block)

    def agree(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many symbols from a on equal those from b on, for places a < b; or backward."""
        origin, found = a, np.zeros(len(a), np.int64)
        query = np.arange(len(a))
        first = self.first_child
        while len(query):
            over_a, over_b = self.parent[a], self.parent[b]
            if forward:
                edge = (first[over_a] == a) & (first[over_b] == b)
                rest = np.minimum(first[over_a + 1] - a, first[over_b + 1] - b)
                down_a, down_b = first[a], first[b]
            else:
                edge = (first[over_a + 1] == a + 1) & (first[over_b + 1] == b + 1)
                rest = -1 - np.minimum(a - first[over_a], b - first[over_b])
                down_a, down_b = first[a + 1] - 1, first[b + 1] - 1
            same = self.symbol[a] == self.symbol[b]
            up = same & edge & (over_a >= 0) & (self.symbol[over_a] == self.symbol[over_b])
            # Blocks of one symbol agree up to the end of the shorter one.
            step = np.where(self.in_block[a], rest, 1 if forward else -1)
            going = same | (a >= self.size)
            ended = query[~going]
            found[ended] = np.abs(a[~going] - origin[ended])
            a = np.where(up, over_a, np.where(same, a + step, down_a))[going]
            b = np.where(up, over_b, np.where(same, b + step, down_b))[going]
            query = query[going]
        return found


@lru_cache(maxsize=2)
def _grid(start: int) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring multiples (i, j) of each p = j - i, for j from `start` to a STRETCH on, by j."""
    end, periods, places = start + STRETCH, [], []
    for p in range(1, isqrt(end - 1) + 1):
        times = np.arange(max(p, -(-start // p)), -(-end // p))
        periods += [np.full(len(times), p), times[times > p]]
        places += [times * p, times[times > p] * p]
    period, place = np.concatenate(periods), np.concatenate(places)
    order = np.argsort(place, kind="stable")
    return (place - period)[order].astype(np.int32), place[order].astype(np.int32)


def find_runs(texts: list[np.ndarray], least: int = 12) -> list[np.ndarray]:
    """The runs of each text, given as numbers that stand for words: rows of start, length, period.

    A run has at least `least` words and two periods, and no neighbour goes on with it. Its period
    is the smallest one. Runs ascend by start, then by period.
    """
    top = max((int(text.max()) for text in texts if len(text)), default=0) + 1
    ends = np.cumsum([len(text) + 1 for text in texts])
    # A symbol of its own stands before each text and after the last one.
    sequence = np.concatenate([part for i, text in enumerate(texts) for part in ([top + i], text)] + [[top + len(texts)]])
    sequence = sequence.astype(np.int64)
    grammar, none = Grammar(sequence), np.empty((0, 3), np.int64)
    starts = ends - [len(text) for text in texts]
    found = []
    a, b, waiting = [], [], 0

    def extend() -> None:
        left, right = np.concatenate(a), np.concatenate(b)
        period = right - left
        start = left - grammar.agree(left - 1, right - 1, forward=False)
        length = right + grammar.agree(left, right, forward=True) - start
        runs = np.stack((start, length, period), axis=1)[length >= np.maximum(2 * period, least)]
        found.append(np.unique(runs, axis=0))

    for text, start in zip(texts, starts.tolist(), strict=True):
        for at in range(0, len(text) if len(text) >= least else 0, STRETCH):
            i, j = _grid(at)
            if len(text) < at + STRETCH:
                to = np.searchsorted(j, np.int32(len(text)))
                i, j = i[:to], j[:to]
            equal = np.flatnonzero(text[i] == text[j])
            a.append(i[equal].astype(np.int64) + start)
            b.append(j[equal].astype(np.int64) + start)
            waiting += len(equal)
            if waiting > 4 * STRETCH:
                extend()
                a, b, waiting = [], [], 0
    if waiting:
        extend()
    if not found:
        return [none] * len(texts)
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a run's period have the same start and length, and come after it.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    parts = np.split(runs, np.searchsorted(runs[:, 0], starts[1:]))
    return [part - (start, 0, 0) for part, start in zip(parts, starts, strict=True)]


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """The periodic runs of words in each document, and its text without their repeats.

    Words end at ASCII white space. Returns doc_id, runs (start, length and smallest period in
    words, by start, then period) and collapsed (the words that no run holds after its first
    period, with single spaces) for every row. Runs have `least` words and two periods at least.
    Null, empty and blank texts have no runs and an empty text; repeated rows get the same answer;
    an empty table gives no rows; columns other than doc_id and text are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            at = 0
            while at < batch.num_rows:
                first, words, numbers, total = at, [], [], 0
                number = defaultdict(count().__next__)
                while at < batch.num_rows and total < BATCH_WORDS:
                    words.append((texts[at].as_py() or b"").split())
                    numbers.append(np.fromiter(map(number.__getitem__, words[-1]), np.int32, len(words[-1])))
                    total += len(words[-1])
                    at += 1
                runs = find_runs(numbers, least)
                offsets = np.cumsum([0, *map(len, runs)])
                rows = np.concatenate(runs)
                spans = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], fields=list(_RUNS.value_type))
                collapsed = [_without_repeats(*text) for text in zip(words, runs, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, at - first),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                        pa.array(collapsed, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )

    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(text AS STRING) AS text").mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
