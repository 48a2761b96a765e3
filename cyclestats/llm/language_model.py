"""Scores texts by an n-gram language model of the corpus.

Every pair and triple of words that occurs in training counts, however rare. Tokens are dealt to
shards by the word before them, each with the two words before it. A shard therefore holds all
successors of its words: one task builds their part of a compact trie, and scores the tokens that
came with them. Only sums per text leave the shard, packed for the piece of the table they go to.

Words that follow a very frequent word are told apart by what stands before that word, so that
no shard grows with the frequency of a word; those of a very frequent pair by their text as well.
What such words and pairs are followed by, and how often a rare word occurs, no shard can count
alone. These counts are added up over all shards first and sent to those that need them, so the
probabilities are the same however the tokens are dealt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from os.path import basename

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestats.llm.components import stored
from cyclestats.llm.trie import EliasFano, open_mapped, to_bytes
from cyclestats.llm.words import Words, mix, text_bytes, words_of
from cyclestats.storage import run_dir

#: The token after each text's last word, which is also what the first word follows.
END_OF_TEXT = np.uint64(0x656E642D6F662D74)
#: Words with at least this share of all tokens, four million at most, are known to every task.
#: The counts of rarer ones are sent to the shards that need them.
COMMON_SHARE = 2.5e-7
#: Text in a shard, and the tokens after which a word or pair is split into classes.
SHARD_BYTES = 6 << 20
CLASS_TOKENS = 1_000_000
#: Shards whose text gives one task's share of the counts that are added up over all shards.
_SHARDS_A_PART = 8
DISCOUNT = 0.75
_STEP = 0.1  # between quantised probabilities, as a power of two
_TEXT_BYTES = 4 << 20
_RARE = np.uint32(1 << 31)
_HALF = np.uint64(32)


def _tokens(column: pa.Array) -> Iterator[tuple[int, Words]]:
    """Words and ends of some rows at a time, with the first row's number."""
    bounds = text_bytes(column)[1]
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _TEXT_BYTES, "right")) - 1)
        words = words_of(column.slice(at, to - at))
        ends = words.offsets[1:] + np.arange(to - at)
        keys = np.empty(len(words.keys) + to - at, np.uint64)
        is_word = np.ones(len(keys), bool)
        is_word[ends] = False
        keys[is_word], keys[ends] = words.keys, END_OF_TEXT
        yield at, Words(keys, np.concatenate(([0], ends + 1)))
        at = to


def _coded(p: np.ndarray) -> np.ndarray:
    """Probabilities as a power of two, rounded down to a step; 255 is the least."""
    return np.clip(np.ceil(-np.log2(p) / _STEP), 0, 255).astype(np.uint8)


def _decoded(codes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Probabilities by id; 0 for -1 and for the least code, which may be rounded up."""
    if not len(codes):
        return np.zeros(len(ids))
    code = np.where(ids >= 0, codes[ids], 255)
    return np.where(code < 255, np.exp2(-_STEP * code), 0.0)


class CommonWords:
    """Frequent words by falling frequency; the end of a text is always the first."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.keys, self.places, self.counts = (arrays[x] for x in ("keys", "places", "counts"))
        self.hot_pairs, self.hot_counts = arrays["hot_pairs"], arrays["hot_counts"]
        self.class_tokens = int(arrays["class_tokens"][0])
        #: Words from this place on are never split.
        self.hot = int(np.searchsorted(-self.counts[1:], -self.class_tokens, "right")) + 1
        #: Training tokens after each context that is split, by its number; 0 stands for no context.
        self.totals = np.concatenate(([0], self.counts[: self.hot], self.hot_counts))

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, class_tokens: int) -> dict[str, np.ndarray]:
        ends = keys == END_OF_TEXT
        order = np.lexsort((keys[~ends], -counts[~ends]))
        keys = np.concatenate(([END_OF_TEXT], keys[~ends][order]))
        by_key = np.argsort(keys)
        return {
            "keys": keys[by_key],
            "places": by_key.astype(np.uint32),
            "counts": np.concatenate(([counts[ends].sum()], counts[~ends][order])).astype(np.int64),
            "hot_pairs": np.empty(0, np.uint64),
            "hot_counts": np.empty(0, np.int64),
            "class_tokens": np.array([class_tokens]),
        }

    def codes(self, keys: np.ndarray) -> np.ndarray:
        """The place of a common word, or a number from `_RARE` on for others."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        rare = keys.astype(np.uint32) | _RARE
        return np.where(self.keys[at] == keys, self.places[at], rare)

    def contexts(self, tokens: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each token: key and code of the word before, code of the one before that, own code."""
        codes = self.codes(tokens.keys)
        starts = tokens.offsets[:-1]
        keys, before = np.roll(tokens.keys, 1), np.roll(codes, 1)
        keys[starts], before[starts] = END_OF_TEXT, 0
        second = np.roll(before, 1)
        second[starts] = 0
        return keys, before, second, codes

    def hot_pair_keys(self, tokens: Words) -> np.ndarray:
        """Pairs of words before a token that are each frequent enough to be split."""
        _, before, second, _ = self.contexts(tokens)
        both = (before < self.hot) & (second < self.hot)
        return second[both].astype(np.uint64) << _HALF | before[both]

    def split_words(self, before: np.ndarray) -> np.ndarray:
        """The number of each word as a context that is split, or 0."""
        number = np.where(before < self.hot, before, 0).astype(np.int64) + 1
        return np.where((before < self.hot) & (self.totals[number] >= self.class_tokens), number, 0)

    def split_pairs(self, before: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of each pair of words as a context that is split, or 0."""
        found = np.zeros(len(before), np.int64)
        if len(self.hot_pairs):
            both = np.flatnonzero((before < self.hot) & (second < self.hot))
            pairs = second[both].astype(np.uint64) << _HALF | before[both]
            at = np.minimum(np.searchsorted(self.hot_pairs, pairs), len(self.hot_pairs) - 1)
            found[both] = np.where(self.hot_pairs[at] == pairs, at + self.hot + 1, 0)
        return found

    def classes(self, words: np.ndarray, pairs: np.ndarray, second: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """The class of each context, by its numbers as a word and a pair; it keeps shards small."""
        found = np.zeros(len(words), np.uint64)
        split, hot = np.flatnonzero(words), np.flatnonzero(pairs)
        parts = (self.totals // self.class_tokens + 1).astype(np.uint64)
        found[split] = mix(second[split].astype(np.uint64) + np.uint64(1)) % parts[words[split]]
        part = mix(texts[hot]) % parts[pairs[hot]] + np.uint64(1)
        found[hot] = mix(found[hot] | part << _HALF) >> np.uint64(33)
        return found


@lru_cache(maxsize=2)
def _open_common(name: str) -> CommonWords:
    return CommonWords(open_mapped(SparkFiles.get(name)))


def _share(spark: SparkSession, arrays: dict[str, np.ndarray]) -> str:
    """Puts arrays where each executor fetches one copy of it; returns its name."""
    path = run_dir(spark, "common_words")
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target)
    data = to_bytes(arrays)
    for at in range(0, len(data), 4 << 20):
        out.write(bytearray(data[at : at + (4 << 20)]))
    out.close()
    sc.addFile(path)
    return basename(path)


def _counted(docs: DataFrame, keys_of: Callable[[Words], np.ndarray]) -> DataFrame:
    """How often each key occurs: key, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        waiting: list[np.ndarray] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            new, n = np.unique(np.concatenate(waiting), return_counts=True)
            every = np.concatenate((keys, new))
            order = np.argsort(every, kind="stable")
            every = every[order]
            first = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1])))
            return every[first], np.add.reduceat(np.concatenate((counts, n))[order], first)

        for batch in batches:
            for _, tokens in _tokens(batch["text"]):
                waiting.append(keys_of(tokens))
                if sum(map(len, waiting)) > 2_000_000:
                    keys, counts = merged()
                    waiting.clear()
                if len(keys) > 4_000_000:  # counts may go out in parts
                    yield out(keys, counts)
                    keys, counts = keys[:0], counts[:0]
        if waiting and sum(map(len, waiting)):
            keys, counts = merged()
        yield out(keys, counts)

    def out(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "key long, n long")
    return counted.groupBy("key").agg(F.sum("n").alias("n"))


def _common_words(words: DataFrame, docs: DataFrame, least: float, class_tokens: int) -> str:
    """Shares the words with at least so many occurrences, and the pairs that must be split."""
    spark = words.sparkSession

    def gathered(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rows = counted.toArrow()
        return rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy()

    common = words.where((F.col("n") >= least) | (F.col("key") == int(END_OF_TEXT.view(np.int64))))
    arrays = CommonWords.of(*gathered(common), class_tokens)
    name = _share(spark, arrays)
    if (arrays["counts"] >= class_tokens).any():
        pairs = _counted(docs, lambda tokens: _open_common(name).hot_pair_keys(tokens))
        keys, counts = gathered(pairs.where(F.col("n") >= class_tokens))
        order = np.argsort(keys)
        return _share(spark, arrays | {"hot_pairs": keys[order], "hot_counts": counts[order]})
    return name


def _squeezed(arrays: list[np.ndarray]) -> bytes:
    """Arrays as compressed bytes; equal places of numbers stand together, as they are alike."""
    planes = (x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes() for x in arrays)
    return pa.compress(b"".join(planes), "zstd", asbytes=True)


def _unsqueezed(data: bytes, kinds: list[tuple[type, int]]) -> list[np.ndarray]:
    sizes = [np.dtype(kind).itemsize * n for kind, n in kinds]
    data = np.frombuffer(pa.decompress(data, sum(sizes), "zstd"), np.uint8)
    parts = np.split(data, np.cumsum(sizes)[:-1])
    return [
        np.ascontiguousarray(part.reshape(-1, n).T).view(kind).ravel() if n else np.empty(0, kind)
        for part, (kind, n) in zip(parts, kinds, strict=True)
    ]


class Placed:
    """Where each token of some texts goes, and what it takes along."""

    def __init__(self, common: CommonWords, tokens: Words, texts: np.ndarray, shards: int):
        """`texts` has a number for the text of each token."""
        keys, before, self.second, self.codes = common.contexts(tokens)
        self.high = np.where(self.codes < _RARE, 0, tokens.keys >> _HALF).astype(np.uint32)
        self.split_words = common.split_words(before)
        self.split_pairs = common.split_pairs(before, self.second)
        classes = common.classes(self.split_words, self.split_pairs, self.second, texts)
        # Common words have small keys, with their class; the top bit marks the others.
        self.keys = np.where(before < _RARE, before | classes << _HALF, keys | np.uint64(1 << 63))
        self.mixed = mix(self.keys)
        self.shard = self.mixed % np.uint64(shards)


def _grams(codes: np.ndarray, high: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Keys of words after contexts that are split, by number; 0 for words on their own."""
    return mix(mix(high.astype(np.uint64) << _HALF | codes) + contexts.astype(np.uint64))


ASKED = "part int, grams int, data binary"
ASKED_KINDS = [np.uint64, np.uint32, np.uint32, np.uint32]  # key, shard, context, count
ADDED = "shard int, grams int, data binary, context int, used double"


def _added_counts(docs: DataFrame, name: str, shards: int) -> DataFrame:
    """Counts that no shard has alone, packed by the shard that needs them.

    Other rows have a `context` that is split, and a part of what its successors use of its
    probability.
    """
    parts = shards // _SHARDS_A_PART + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = _open_common(name)
        for batch in batches:
            rows = batch["row"].to_numpy().view(np.uint64)
            learned = batch["learned"].to_numpy(zero_copy_only=False)
            for at, tokens in _tokens(batch["text"]):
                text = at + tokens.rows()
                placed = Placed(common, tokens, rows[text], shards)
                asked = []
                rare = np.flatnonzero(placed.codes >= _RARE)
                for contexts, of in (
                    (np.zeros(len(text), np.int64), rare),
                    (placed.split_words, np.flatnonzero(placed.split_words)),
                    (placed.split_pairs, np.flatnonzero(placed.split_pairs)),
                ):
                    grams = _grams(placed.codes[of], placed.high[of], contexts[of])
                    asked.append((grams, placed.shard[of], contexts[of], learned[text[of]]))
                grams, shard, contexts, n = map(np.concatenate, zip(*asked, strict=True))
                if not len(grams):
                    continue
                part = grams % np.uint64(parts)
                order = np.lexsort((shard, grams, part))
                part, grams, shard, contexts = part[order], grams[order], shard[order], contexts[order]
                first = np.flatnonzero(_changes(grams) | _changes(shard))
                n = np.add.reduceat(n[order].astype(np.int64), first)
                columns = [grams[first], shard[first], contexts[first], n]
                columns = [x.astype(kind) for x, kind in zip(columns, ASKED_KINDS, strict=True)]
                yield _packed_by(part[first], columns, ["part", "grams", "data"])

    def add(table: pa.Table) -> pa.Table:
        common = _open_common(name)
        grams, shard, contexts, n = _unpacked(table, ASKED_KINDS)
        known, gram = np.unique(grams, return_inverse=True)
        totals = np.bincount(gram, n, len(known)).astype(np.int64)
        context = np.zeros(len(known), np.int64)
        context[gram] = contexts
        order = np.lexsort((gram, shard))
        gram, shard = gram[order], shard[order]
        first = _changes(gram) | _changes(shard)
        gram, shard = gram[first], shard[first]
        answers = _packed_by(shard, [known[gram], totals[gram]], ["shard", "grams", "data"])
        seen = np.flatnonzero((context > 0) & (totals > 0))
        codes = _coded((totals[seen] - DISCOUNT) / common.totals[context[seen]])
        used = np.bincount(context[seen], _decoded(codes, np.arange(len(seen))))
        split = np.unique(context[seen])
        none, no_context = [None] * len(split), [None] * len(answers)
        return pa.table(
            {
                "shard": pa.array([*answers["shard"].to_pylist(), *none], pa.int32()),
                "grams": pa.array([*answers["grams"].to_pylist(), *none], pa.int32()),
                "data": pa.array([*answers["data"].to_pylist(), *none], pa.binary()),
                "context": pa.array([*no_context, *split.tolist()], pa.int32()),
                "used": pa.array([*no_context, *used[split].tolist()], pa.float64()),
            }
        )

    asked = docs.select("row", "learned", "text").mapInArrow(ask, ASKED)
    return stored(asked.groupBy("part").applyInArrow(add, ADDED), "added_counts")


def _changes(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before."""
    return np.concatenate(([True], values[1:] != values[:-1]))


def _packed_by(groups: np.ndarray, arrays: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row for each run of equal groups: the group, how much it has, and that packed."""
    cuts = np.append(np.flatnonzero(_changes(groups)), len(groups))
    data = [_squeezed([x[a:b] for x in arrays]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    columns = [pa.array(groups[cuts[:-1]].astype(np.int32)), pa.array(np.diff(cuts).astype(np.int32))]
    return pa.RecordBatch.from_arrays([*columns, pa.array(data, pa.binary())], names)


def _unpacked(table: pa.Table, kinds: list[type]) -> list[np.ndarray]:
    """The arrays of all rows that were packed so, joined."""
    rows = zip(table["grams"].to_pylist(), table["data"], strict=True)
    parts = [_unsqueezed(data.as_py(), [(kind, n) for kind in kinds]) for n, data in rows]
    return [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.empty(0, x) for x in kinds]


OWN = "array<struct<doc_id: long, tokens: long, known: long, logs: double>>"
PIECES = f"shard int, piece long, contexts int, tokens int, texts int, data binary, own {OWN}"


def _dealt(docs: DataFrame, name: str, shards: int) -> DataFrame:
    """All tokens with the two words before them, packed by shard.

    Texts are numbered within a `piece` of a task's rows. One row of each piece also lists its
    texts, with what their common words say on their own.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, place = _open_common(name), TaskContext.get().partitionId() << 32
        for batch in batches:
            rows = batch["row"].to_numpy().view(np.uint64)
            learned = batch["learned"].to_numpy(zero_copy_only=False)
            for at, tokens in _tokens(batch["text"]):
                text, size = tokens.rows(), len(tokens.offsets) - 1
                row = rows[at : at + size]
                piece = (mix(row + np.arange(place, place + size, dtype=np.uint64))).sum(dtype=np.uint64)
                place += 1
                placed = Placed(common, tokens, row[text], shards)
                codes = placed.codes
                counts = np.where(codes < _RARE, common.counts[np.where(codes < _RARE, codes, 0)], 0)
                columns = [
                    batch["doc_id"].slice(at, size),
                    pa.array(np.diff(tokens.offsets)),
                    pa.array(np.bincount(text, counts > 0, size).astype(np.int64)),
                    pa.array(np.bincount(text, np.log10(counts + 1.0), size)),
                ]
                own = pa.StructArray.from_arrays(columns, ["doc_id", "tokens", "known", "logs"])
                order = np.argsort(placed.shard << np.uint64(40) | placed.mixed >> np.uint64(24), kind="stable")
                keys, shard, high = placed.keys[order], placed.shard[order], placed.high[order]
                second, codes, text = placed.second[order], codes[order], text[order].astype(np.uint32)
                cuts = np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1], [True])))
                packed = []
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    new = np.flatnonzero(np.concatenate(([True], keys[a + 1 : b] != keys[a : b - 1])))
                    lengths = np.diff(new, append=b - a).astype(np.uint32)
                    held, index = np.unique(text[a:b], return_inverse=True)
                    parts = [keys[a:b][new], lengths, second[a:b], codes[a:b], high[a:b], index.astype(np.uint32)]
                    data = _squeezed([*parts, np.diff(held, prepend=held[:1] * 0), learned[at + held].astype(np.uint8)])
                    packed.append((int(shard[a]), len(new), int(b - a), len(held), data))
                shard, contexts, n, texts, data = zip(*packed, strict=True)
                offsets = pa.array([0] + [size] * len(packed), pa.int32())
                missing = pa.array([False] + [True] * (len(packed) - 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard, pa.int32()),
                        pa.array([int(piece.view(np.int64))] * len(packed)),
                        *(pa.array(x, pa.int32()) for x in (contexts, n, texts)),
                        pa.array(data, pa.binary()),
                        pa.ListArray.from_arrays(offsets, own, mask=missing),
                    ],
                    ["shard", "piece", "contexts", "tokens", "texts", "data", "own"],
                )

    return docs.select("doc_id", "row", "learned", "text").mapInArrow(deal, PIECES)


class Successors:
    """A level of the trie: what follows each context, with quantised discounted probabilities."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, split: np.ndarray, totals: np.ndarray, left: np.ndarray):
        """Keys rise; each is its context's number, then a word's code in the lower half.

        `split` has each context's number among those that are split, whose totals and what their
        successors leave are given, or 0.
        """
        seen = np.flatnonzero(counts)
        parents = (keys[seen] >> _HALF).astype(np.int64)
        self.totals = np.where(split > 0, totals[split], np.bincount(parents, counts[seen], len(split)))
        self.places = EliasFano.of(keys[seen])
        self.codes = _coded((counts[seen] - DISCOUNT) / self.totals[parents])
        used = np.bincount(parents, _decoded(self.codes, np.arange(len(seen))), len(split))
        self.left = np.where(split > 0, left[split], 1 - used)  # for words that didn't follow the context

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        return _decoded(self.codes, self.places.find(keys))


def _numbered(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of numbers, ascending, and the place of each pair among them."""
    return np.unique(high.astype(np.uint64) << _HALF | low, return_inverse=True)


#: Sums over a text's tokens in one shard: its number (less the one before), then what to add.
SUMS = [np.uint32, np.uint32, np.float64, np.float32]


def _scored(dealt: DataFrame, added: DataFrame, name: str, size: float) -> DataFrame:
    """What each shard adds to its texts, packed by piece."""
    used = added.where("context IS NOT NULL").groupBy("context").agg(F.sum("used").alias("used")).toArrow()
    left = np.ones(max(used["context"].to_pylist(), default=0) + 1)
    left[used["context"].to_numpy()] -= used["used"].to_numpy()

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        common = _open_common(name)
        grams, totals = _unpacked(answers, [np.uint64, np.int64])
        order = np.argsort(grams)
        grams, totals = grams[order], totals[order]

        def add_others(counts: np.ndarray, wanted: np.ndarray, code: np.ndarray, high: np.ndarray, contexts: np.ndarray):
            """Puts the counts over all shards where they are wanted."""
            keys = _grams(code[wanted], high[wanted], contexts)
            counts[wanted] = totals[np.searchsorted(grams, keys)]

        pieces, ends = [], [0]
        for row in table.select(["contexts", "tokens", "texts", "data"]).to_pylist():
            words, n, held = row["contexts"], row["tokens"], row["texts"]
            kinds = [(np.uint64, words), *[(np.uint32, x) for x in (words, n, n, n, n, held)], (np.uint8, held)]
            keys, lengths, second, codes, high, text, numbers, learned = _unsqueezed(row["data"], kinds)
            pieces.append((keys, lengths, second, codes, high, text + np.uint32(ends[-1]), numbers, learned))
            ends.append(ends[-1] + held)
        keys, lengths, second, codes, high, text, numbers, learned = map(np.concatenate, zip(*pieces, strict=True))
        del pieces
        words, word = np.unique(keys, return_inverse=True)
        pairs, pair = _numbered(np.repeat(word, lengths), second)
        triples, triple = _numbered(pair, codes)
        counts = np.bincount(triple, learned[text], len(triples))
        code, high_of = triples.astype(np.uint32), np.empty(len(triples), np.uint32)
        high_of[triple] = high
        pair_of = (triples >> _HALF).astype(np.int64)
        word_of = (pairs[pair_of] >> _HALF).astype(np.int64)

        before = np.where(words < np.uint64(1 << 63), words.astype(np.uint32), _RARE)
        split = common.split_pairs(before[(pairs >> _HALF).astype(np.int64)], pairs.astype(np.uint32))
        wanted = np.flatnonzero(split[pair_of])
        followed = counts.copy()
        add_others(followed, wanted, code, high_of, split[pair_of[wanted]])
        after_pairs = Successors(triples, followed, split, common.totals, left)
        nexts, place = _numbered(word_of, code)
        high_next = np.empty(len(nexts), np.uint32)
        high_next[place] = high_of
        split = common.split_words(before)
        parents = (nexts >> _HALF).astype(np.int64)
        wanted = np.flatnonzero(split[parents])
        followed = np.bincount(place, counts, len(nexts))
        add_others(followed, wanted, nexts.astype(np.uint32), high_next, split[parents[wanted]])
        after_words = Successors(nexts, followed, split, common.totals, left)

        alone = common.counts[np.where(code < _RARE, code, 0)] + 1.0
        wanted = np.flatnonzero(code >= _RARE)
        add_others(alone, wanted, code, high_of, np.zeros(len(wanted), np.int64))
        alone[wanted] += 1
        p = after_words.left[word_of] * alone / size + after_words.probabilities(nexts)[place]
        p = np.log10(after_pairs.left[pair_of] * p + after_pairs.probabilities(triples))

        # Rare words before a token are all here, so this is where they are counted.
        seen = np.where(words < np.uint64(1 << 63), 0, after_words.totals)
        word = np.repeat(word, lengths)
        sums = [
            numbers,
            np.bincount(text, (seen > 0)[word], len(numbers)),
            np.bincount(text, np.log10(seen + 1.0)[word], len(numbers)),
            np.bincount(text, p[triple], len(numbers)),
        ]
        sums = [x.astype(kind) for x, kind in zip(sums, SUMS, strict=True)]
        data = [_squeezed([x[a:b] for x in sums]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return table.select(["piece", "tokens", "texts", "own"]).append_column("data", pa.array(data, pa.binary()))

    answers = added.where("shard IS NOT NULL").select("shard", "grams", "data")
    both = dealt.groupBy("shard").cogroup(answers.groupBy("shard"))
    return both.applyInArrow(score, f"piece long, tokens int, texts int, own {OWN}, data binary")


def _added_up(table: pa.Table) -> pa.Table:
    """The texts of a piece, with what all shards add to them."""
    texts = pa.concat_arrays([chunk.flatten() for chunk in table["own"].chunks])
    doc_id, tokens, known, logs = texts.flatten()
    if pc.sum(tokens).as_py() != pc.sum(table["tokens"]).as_py():
        raise RuntimeError("the documents came in another order when a task ran again; write them to a table first")
    known, logs, score = known.to_numpy().copy(), logs.to_numpy().copy(), np.zeros(len(texts))
    for row in table.select(["texts", "data"]).to_pylist():
        numbers, *sums = _unsqueezed(row["data"], [(kind, row["texts"]) for kind in SUMS])
        numbers = np.cumsum(numbers)
        for whole, part in zip((known, logs, score), sums, strict=True):
            whole[numbers] += part.astype(whole.dtype)
    columns = [doc_id, tokens, *map(pa.array, (known, logs, score))]
    return pa.Table.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "logs", "score"])


def score_texts(
    docs: DataFrame,
    learned: Column,
    common_share: float = COMMON_SHARE,
    shard_bytes: int = SHARD_BYTES,
    class_tokens: int = CLASS_TOKENS,
) -> DataFrame:
    """log10 probabilities of whole texts: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    The model is learned from the rows for which `learned` is true. `base_score` takes each token
    on its own, with one added to every count; `score` is the model's, which also knows what tends
    to follow one word or two. Words end at white space and have A-Z as a-z; each text ends with
    one more token. Null texts count as empty ones; repeated rows are scored alike, and count as
    often in training; if no row is learned from, no token is known. Other columns are ignored.
    Rows must keep their order when a lost task runs again, as those of a table do; the job fails
    if they don't.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.coalesce(learned, F.lit(False)).alias("learned"),
    ).withColumn("row", F.xxhash64("doc_id", "text", "learned"))
    training = docs.where("learned")
    words = stored(_counted(training, lambda tokens: tokens.keys), "word_counts")
    n = F.coalesce(F.sum("n"), F.lit(0))
    total, distinct = words.agg(n, F.count("*")).first()
    least = common_share * total
    name = _common_words(words, training, least, class_tokens)
    text_size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards, size = text_size // shard_bytes + 1, float(total + distinct + 1)
    sums = _scored(_dealt(docs, name, shards), _added_counts(docs, name, shards), name, size)
    scored = sums.groupBy("piece").applyInArrow(
        _added_up, "doc_id long, n_tokens long, n_known long, logs double, score double"
    )
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(size))).alias("base_score"),
        "score",
    )
