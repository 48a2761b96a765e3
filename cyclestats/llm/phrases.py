"""Finds passages of test items in training documents through a positional inverted index.

The index is a table of shards. Each shard holds the postings of some whole documents: for every
word, the sorted positions where it stands. A search looks up a passage's rarest word first,
shifts its positions by the word's place in the passage and keeps those where the other words'
postings agree, so common words are only asked about the few places left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestats.llm.words import ALPHANUMERIC, Words, words_of
from cyclestats.storage import run_dir

SHARD = (
    "doc_ids array<long>, offsets array<long>, terms binary, firsts binary, positions binary"
)
FOUND = (
    "shard long, doc int, doc_id long, n_words long, "
    "spans array<struct<start:long, end:long>>, items array<string>"
)
_SHARD_BYTES = 2 << 20


def index_documents(docs: DataFrame) -> DataFrame:
    """Postings of all words of the documents' whole texts, in shards of whole documents.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z as a-z. Null and empty
    texts are documents without words; an empty table has no shards.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                sizes = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch[1][at : at + 4096]])
                count = max(1, int(np.searchsorted(sizes, _SHARD_BYTES, "right")))
                yield shard(batch.slice(at, count))
                at += count

    def shard(docs: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(docs[1], ALPHANUMERIC)
        order = np.argsort(words.keys, kind="stable")
        keys = words.keys[order]
        firsts = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
        columns = [
            pa.array([docs[0].to_pylist()], pa.list_(pa.int64())),
            pa.array([words.offsets], pa.list_(pa.int64())),
            *(
                pa.array([x.tobytes()], pa.binary())
                for x in (keys[firsts], firsts.astype("<u4"), order.astype("<u4"))
            ),
        ]
        return pa.RecordBatch.from_arrays(
            columns, ["doc_ids", "offsets", "terms", "firsts", "positions"]
        )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(build, SHARD)


class Passages:
    """Every run of `size` words of the items; an item with fewer words is one passage."""

    def __init__(self, ids: list[str | None], words: Words, size: int):
        rows, lengths = [], np.diff(words.offsets)
        for item in np.flatnonzero(lengths):
            keys = words.keys[words.offsets[item] : words.offsets[item + 1]]
            runs = np.lib.stride_tricks.sliding_window_view(keys, min(size, len(keys)))
            rows += [(run, item) for run in runs]
        self.ids = ids
        self.items = np.array([item for _, item in rows], np.int64)
        self.sizes = np.array([len(run) for run, _ in rows], np.int64)
        self.keys = np.zeros((len(rows), size), np.uint64)
        for i, (run, _) in enumerate(rows):
            self.keys[i, : len(run)] = run


class Postings:
    """A shard's index, read from its stored row."""

    def __init__(self, terms: bytes, firsts: bytes, positions: bytes):
        self.terms = np.frombuffer(terms, np.uint64)
        places = np.frombuffer(positions, "<u4").astype(np.uint64)
        starts = np.frombuffer(firsts, "<u4").astype(np.int64)
        self.counts = np.diff(starts, append=len(places))
        self.starts = starts
        # Term and position in one number: postings of all terms are one sorted list.
        self.places = np.repeat(np.arange(len(starts), dtype=np.uint64) << np.uint64(32), self.counts) | places

    def search(self, passages: Passages, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Passages found and the positions where they start."""
        n, width = passages.keys.shape
        if not n or not len(self.terms):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        term = np.minimum(np.searchsorted(self.terms, passages.keys), len(self.terms) - 1)
        used = np.arange(width) < passages.sizes[:, None]
        possible = np.flatnonzero(((self.terms[term] == passages.keys) | ~used).all(axis=1))
        term, used = term[possible], used[possible]
        counts = np.where(used, self.counts[term], np.iinfo(np.int64).max)
        rarest_first = np.argsort(counts, axis=1, kind="stable")
        first = rarest_first[:, :1]
        first_term = np.take_along_axis(term, first, 1)[:, 0]
        found = np.repeat(np.arange(len(possible)), self.counts[first_term])
        step = np.arange(len(found)) - np.repeat(
            np.cumsum(self.counts[first_term]) - self.counts[first_term], self.counts[first_term]
        )
        place = self.places[self.starts[first_term][found] + step] & np.uint64(0xFFFFFFFF)
        start = place.astype(np.int64) - first[found, 0]
        for rank in range(1, width):
            word = rarest_first[found, rank]
            at = start + word
            low = (term[found, word].astype(np.int64) << 32) + np.maximum(at - slack, 0)
            high = (term[found, word].astype(np.int64) << 32) + at + slack
            next_place = np.searchsorted(self.places, low.astype(np.uint64))
            there = next_place < len(self.places)
            there[there] = self.places[next_place[there]].astype(np.int64) <= high[there]
            there |= ~used[found, word]
            there &= at + slack >= 0
            found, start = found[there], start[there]
        return possible[found], start


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    order = np.argsort(starts, kind="stable")
    spans: list[dict[str, int]] = []
    for start, end in zip(starts[order].tolist(), ends[order].tolist(), strict=True):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"start": start, "end": end})
    return spans


def search_index(index: DataFrame, passages: Passages, slack: int = 0) -> DataFrame:
    """Every indexed document with the spans of words that passages cover, and their items.

    With `slack`, each word may stand up to so many words away from its place in the passage.
    """
    shared = index.sparkSession.sparkContext.broadcast(passages)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = shared.value
        for batch in batches:
            for row in range(batch.num_rows):  # one by one, as each holds many documents
                shard, doc_ids, offsets, *postings = (column[row].as_py() for column in batch.columns)
                offsets = np.array(offsets, np.int64)
                found, start = Postings(*postings).search(passages, slack)
                start = np.maximum(start, 0)
                end = np.minimum(start + passages.sizes[found], offsets[-1])
                doc = np.searchsorted(offsets, start, "right") - 1
                whole = end <= offsets[doc + 1]  # not over the border of two documents
                found, start, end, doc = found[whole], start[whole], end[whole], doc[whole]
                spans: list[list] = [[] for _ in doc_ids]
                items: list[list] = [[] for _ in doc_ids]
                order = np.argsort(doc, kind="stable")
                hit, firsts = np.unique(doc[order], return_index=True)
                for d, here in zip(hit, np.split(order, firsts)[1:], strict=True):
                    spans[d] = _merged(start[here] - offsets[d], end[here] - offsets[d])
                    ids = {passages.ids[i] for i in passages.items[found[here]]}
                    items[d] = sorted(ids - {None})
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": [shard] * len(doc_ids),
                        "doc": range(len(doc_ids)),
                        "doc_id": doc_ids,
                        "n_words": np.diff(offsets),
                        "spans": spans,
                        "items": items,
                    },
                    schema=schema,
                )

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema(
        [
            ("shard", pa.int64()),
            ("doc", pa.int32()),
            ("doc_id", pa.int64()),
            ("n_words", pa.int64()),
            ("spans", pa.list_(span)),
            ("items", pa.list_(pa.string())),
        ]
    )
    return index.mapInArrow(search, FOUND)


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    words: int = 10,
    slack: int = 0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Which words of each document stand in a passage of `words` words of any item.

    `docs` has doc_id and text, `items` item_id and text; other columns are ignored. Returns
    doc_id, n_words, spans (start and end of covered words) and items (ids, sorted, each once) for
    every row of `docs`, repeated ones too. Null texts have no words; with an empty table of items
    nothing is covered. Items without an id cover words but aren't listed. The items go to the
    executors in blocks of about `block_bytes`, each searched over the whole stored index.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "word_index")
    index_documents(docs).write.parquet(path)
    index = spark.read.parquet(path).select(F.monotonically_increasing_id().alias("shard"), "*")
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = []
    for i in range(blocks):
        mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i
        block = items.where(mine).toArrow().combine_chunks()
        texts = block["text"].combine_chunks() if block.num_rows else pa.array([], pa.string())
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks)
        passages = Passages(block["item_id"].to_pylist(), words_of(texts, ALPHANUMERIC), words)
        found.append(search_index(index, passages, slack))
    if blocks == 1:
        return found[0].select("doc_id", "n_words", "spans", "items")
    all_found = found[0]
    for more in found[1:]:
        all_found = all_found.unionByName(more)
    # The spans of several blocks may overlap: sorted by start, each joins the last or follows it.
    joined = """aggregate(array_sort(flatten(collect_list(spans))), cast(array() as array<struct<start:long,end:long>>),
        (done, s) -> if(size(done) > 0 and s.start <= element_at(done, -1).end,
            concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                'end', greatest(s.end, element_at(done, -1).end)))),
            concat(done, array(s))))"""
    return (
        all_found.groupBy("shard", "doc", "doc_id", "n_words")
        .agg(
            F.expr(joined).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        .drop("shard", "doc")
    )
