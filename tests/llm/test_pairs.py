"""Near duplicates, benchmark passages, components and nearest vectors against brute force."""

import re
from itertools import combinations

import pytest

from cyclestats.llm import components
from cyclestats.llm import near_duplicates as nd
from cyclestats.llm.components import connected_components
from cyclestats.llm.phrases import find_passages
from cyclestats.llm.vectors import nearest_vectors
from tests.llm.rows import ODD_TEXTS, documents, words


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def smallest_reachable(nodes, links):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def edited(text, seed):
    return [w if (i + seed) % 97 else f"new{seed}" for i, w in enumerate(text)]


@pytest.fixture
def copies():
    base, other = words(300, 2), words(12, 3)
    near = [" ".join(edited(base, s)) for s in range(12)]
    chain = [" ".join(base[10 * i : 10 * i + 200]) for i in range(8)]  # each like the next only
    return [*ODD_TEXTS, *near, *chain, " ".join(other), " ".join(other).upper(), " ".join(other[:3])]


@pytest.mark.parametrize("large", [2000, 3])
def test_near_duplicates(spark, monkeypatch, copies, large):
    monkeypatch.setattr(nd, "LARGE_CLUSTER", large)  # 3: nearly all clusters are split
    monkeypatch.setattr(nd, "_PIVOTS", min(large, 64))
    sets = {}
    for i, text in enumerate(copies):
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    got = nd.near_duplicates(documents(spark, copies)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}


@pytest.mark.parametrize("large", [1000, 100])
def test_near_copies_of_a_passage_that_many_quote(spark, monkeypatch, large):
    monkeypatch.setattr(nd, "LARGE_NODE", large)
    passages = [words(100, 10 + i) for i in range(12)]
    texts = [" ".join(passages[i % 12] + words(100, 100 + i)) for i in range(12_000)]
    for i, passage in enumerate(passages):
        texts += [" ".join(passage), " ".join(passage[:-8] + words(8, 50 + i))]
    got = nd.near_duplicates(documents(spark, texts)).where("component_id <> doc_id").collect()
    assert {(r.component_id, r.doc_id) for r in got} == {(i, i + 1) for i in range(12_000, 12_024, 2)}


def test_tasks_that_read_links_compare_nothing(spark, monkeypatch, copies):
    monkeypatch.setattr(nd, "LARGE_CLUSTER", 3)
    monkeypatch.setattr(nd, "_PIVOTS", 3)
    plans = []

    def components_of(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return connected_components(links)

    monkeypatch.setattr(nd, "connected_components", components_of)
    nd.near_duplicates(documents(spark, copies)).count()
    assert len(plans) >= 3 and not any("InArrow" in plan for plan in plans)


def test_near_duplicates_of_nothing_and_null_ids(spark):
    docs = documents(spark, ["some text"])
    assert nd.near_duplicates(docs.limit(0)).count() == 0
    row = nd.near_duplicates(docs.selectExpr("CAST(NULL AS LONG) AS doc_id", "text")).first()
    assert (row.component_id, row.kept) == (None, False)


@pytest.mark.parametrize("room", [1 << 15, 30])
def test_components(spark, monkeypatch, room):
    monkeypatch.setattr(components, "TASK_EDGES", room)
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 50), (50, 60), (7, 7), (60, 100), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()
    assert {r.node: r.component for r in got} == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50, 100: 50}


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_passages(spark, block_bytes):
    item = words(25, 4)
    texts = [*ODD_TEXTS, " ".join(item[3:15]).upper() + "! more", "so: " + ", ".join(item), "a " + " ".join(item[:9]), "short one is here"]
    items = spark.createDataFrame([("x", " ".join(item)), ("y", " ".join(item[5:20])), ("z", "Short one"), ("n", None), (None, "")],
                                  "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    want = {}
    for i, text in enumerate(texts):
        doc, hit, found = split(text), set(), set()
        for row in items.collect():
            w = split(row.text)
            for run in [w[j : j + 10] for j in range(max(1, len(w) - 9))] if w else []:
                for at in range(len(doc) - len(run) + 1):
                    if doc[at : at + len(run)] == run:
                        hit |= set(range(at, at + len(run)))
                        found.add(row.item_id)
        want[i] = (len(doc), hit, sorted(found))
    got = find_passages(documents(spark, texts), items, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_words, {p for s in r.spans for p in range(s.start, s.end)}, r["items"]) for r in got} == want
    assert find_passages(documents(spark, ["a b"]), items.limit(0)).first().spans == []


def test_passages_with_moved_words(spark):
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    docs = documents(spark, ["one two new three four", "four one nothing else"])
    near = find_passages(docs, items, words=4, slack=1).orderBy("doc_id").collect()
    assert [bool(r.spans) for r in near] == [True, False]


def test_nearest_vectors(spark):
    nan = float("nan")
    rows = [(i, [((i * 37 + j * 11) % 19 - 9) / 7 for j in range(5)]) for i in range(60)]
    rows += [(60, None), (61, [1.0, None, 1.0, 1.0, 1.0]), (62, [nan] * 5), (63, [2.0]), (3, rows[3][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    ints = {i: [int(1024 * float(x) // 1) for x in v] for i, v in vectors.collect() if i not in (60, 61, 62)}
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    want = []
    for q in range(0, 60, 20):
        best = sorted((-score(ints[q], v), i) for i, v in ints.items() if i != q)[:4]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    queries = vectors.where("vec_id % 20 = 0")
    got = nearest_vectors(vectors, queries, k=4, chunk_rows=7).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == want
    assert nearest_vectors(vectors.limit(0), queries).count() == 0
