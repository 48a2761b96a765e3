"""Shards, periodic runs and manifests against brute force."""

import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cyclestats.llm import periodic_runs as pr
from cyclestats.llm import sharding
from cyclestats.llm.manifest import build_manifest, folded, proof_digest, row_digest
from tests.llm.rows import ODD_TEXTS, documents, words


@pytest.mark.parametrize("range_rows", [20_000, 40])
def test_shards_are_even_and_keep_copies_together(spark, monkeypatch, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    texts = [" ".join(words(60 + i % 7, i)) for i in range(2_000)] + [None, "", "é"] + [" ".join(words(60, 1))] * 3
    texts += [" ".join(words(80, 5))] * 900  # far more than a shard holds
    docs = documents(spark, texts).withColumn("size", F.lit("x")).withColumn("range", F.lit(1))
    rows = sharding.shard_documents(docs, 5).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    shards, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        shards[r.shard].append(r)
        homes[texts[r.doc_id] or ""].add(r.shard)
    sizes = [sum(r["size"] for r in shards[i]) for i in range(5)]
    assert max(sizes) - min(sizes) < 0.03 * sum(sizes) / 5
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert [t for t, found in homes.items() if len(found) > 1] in ([], [texts[-1]])


def test_shards_of_odd_tables(spark):
    assert sharding.shard_documents(documents(spark, ["a"]).limit(0)).count() == 0
    one = sharding.shard_documents(documents(spark, ["a"]), 8).collect()
    assert len(one) == 1 and one[0].slot == 0
    docs = documents(spark, ["a", "a", None]).withColumn("doc_id", F.lit(None).cast("long"))
    places = [(r.shard, r.slot) for r in sharding.shard_documents(docs.union(docs), 2).collect()]
    assert len(set(places)) == 6


def runs_of(text, least):
    found = {}
    for p in range(1, len(text) // 2 + 1):
        i = 0
        while i + p < len(text):
            start = i
            while i + p < len(text) and text[i] == text[i + p]:
                i += 1
            if i > start and i - start + p >= max(2 * p, least):
                found.setdefault((start, i - start + p), p)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), min_size=1, max_size=4), st.sampled_from([2, 5, 12]))
def test_runs_equal_a_plain_search(texts, least):
    got = pr.find_runs([np.array(t, np.int32) for t in texts], least)
    assert [list(map(tuple, runs.tolist())) for runs in got] == [runs_of(t, least) for t in texts]


def test_runs_in_long_texts(monkeypatch):
    monkeypatch.setattr(pr, "STRETCH", 64)
    pr._grid.cache_clear()
    text = [w for n in range(2, 12) for w in words(n, n) * 6]
    number = {w: i for i, w in enumerate(dict.fromkeys(text))}
    got = pr.find_runs([np.array([number[w] for w in text], np.int32)])
    assert list(map(tuple, got[0].tolist())) == runs_of(text, 12)
    pr._grid.cache_clear()


def test_text_without_repeats(spark):
    line = " ".join(words(5, 1))
    texts = [*ODD_TEXTS, f"before\t{line} {line}\n{line} after", "same " * 300_000]
    rows = pr.periodic_runs(documents(spark, texts)).orderBy("doc_id").collect()
    assert [len(r.runs) for r in rows] == [0] * len(ODD_TEXTS) + [1, 1]
    assert [r.collapsed for r in rows] == [" ".join((t or "").split()) for t in ODD_TEXTS] + [f"before {line} after", "same"]
    assert pr.periodic_runs(documents(spark, ["a"]).limit(0)).count() == 0


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes, fanout):
    """The root and every leaf's path of (digests before, digests after)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i - i % fanout
            paths[leaf].append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + fanout])))
        nodes = [digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
        at = [i // fanout for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_manifest_equals_a_plain_tree(spark, fanout):
    # Columns named like those that the operator works with.
    rows = [(i, lang, f"é{i}" if i % 5 else None) for lang, n in [("b", 300), (None, 17), ("a", 1), ("é", 16)]
            for i in range(n, 0, -1)]
    df = spark.createDataFrame(rows, "position long, members string, digest string")
    found = build_manifest(df, "position", "members", row_digest("position", "digest"), fanout)
    got = found.select("row.*", "leaf", "subroot", "root", proof_digest(F.col("path")),
                       folded(F.col("leaf"), F.col("path"))).collect()
    sized = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = [(lang, sorted(r for r in rows if r[1] == lang)) for lang in (None, "a", "b", "é")]
    trees = [tree([digest(sized(i) + sized(t)) for i, _, t in group], fanout) for _, group in groups]
    root, tops = tree([subroot for subroot, _ in trees], fanout)
    want = []
    for (_, group), (subroot, paths), top in zip(groups, trees, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            proof = digest("".join(a + b for a, b in path + top))
            want.append((*row, digest(sized(row[0]) + sized(row[2])), subroot, root, proof, root))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_manifest_of_odd_tables(spark):
    docs = documents(spark, ["a", "a"]).withColumn("doc_id", F.lit(None).cast("long"))
    build = lambda df: build_manifest(df, "doc_id", "lang", row_digest("doc_id", "text"))
    assert build(docs.limit(0)).count() == 0
    assert [r.root == r.leaf and r.path == [] for r in build(docs.limit(1)).collect()] == [True]
    proofs = build(docs.union(docs)).select(folded(F.col("leaf"), F.col("path")) == F.col("root")).collect()
    assert proofs == [(True,)] * 4
