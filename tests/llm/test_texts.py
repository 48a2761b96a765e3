"""Packing, secrets, licences, pages, URLs, toxicity and language-model scores."""

import base64
import json
import math
import os
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cyclestats.llm import packing, toxicity
from cyclestats.llm.components import stored
from cyclestats.llm.html import article_text, extract_main_text, read_blocks
from cyclestats.llm.language_model import score_texts
from cyclestats.llm.licenses import KNOWN_TEXTS, find_licenses
from cyclestats.llm.packing import pack_documents
from cyclestats.llm.secrets import find_secrets, redact_secrets, scan_secrets
from cyclestats.llm.toxicity import score_toxicity, train_toxicity
from cyclestats.llm.trie import EliasFano
from cyclestats.llm.urls import judge_urls
from tests.llm.rows import ODD_TEXTS, documents, words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_long_white_space_is_encoded():
    ours, plain = packing.Tokenizer(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    ids = lambda text: np.frombuffer(ours.encode(text), "<u4").tolist()
    for space in (" " * 12_000, " \n\t\u3000" * 4_000):
        for text in (space, f"a{space}", f"{space}a", f"a{space}'s", f"a {space}<|endoftext|>{space} 1{space}b c"):
            assert ids(text) == plain.encode(text, add_special_tokens=False).ids
    assert len(ids("a" + " " * 1_200_000 + "b")) == len(ids(" " * 1_199_999)) + 2


def test_packed_ids_make_up_every_document(spark):
    texts = [*ODD_TEXTS, "two  spaces \n and <|endoftext|> it's\x1c", *(" ".join(words(n, n)) for n in range(1, 90, 4))]
    pieces = pack_documents(documents(spark, texts), TOKENIZER, window=128).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        docs[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids = [x for _, part, _ in sorted(docs[i]) for x in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert {n for *_, n in docs[i]} == {len(ids)}
    for parts in sequences.values():
        ends = [sum(n for _, n in sorted(parts)[:k]) for k in range(len(parts) + 1)]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 128
    part_filled = [s for s in sequences.values() if sum(n for _, n in s) < 128]
    assert len(part_filled) <= documents(spark, texts).rdd.getNumPartitions()


def _der(tag, *values):
    body = b"".join(values)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_secrets_are_confirmed_by_structure(spark):
    # Invented credentials: none of them opens anything.
    number = _der(2, b"\x11" * 64)
    key = base64.b64encode(_der(0x30, _der(2, b"\0"), *[number] * 8)).decode()
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    lines = "\n".join(key[i : i + 64] for i in range(0, len(key), 64))
    text = f"é {token} then\n{lines}\nPassword = 'hunter2222' token: token=ab AKIA{'Z' * 16} {'0a' * 12}"
    found = {kind: text[a:b] for kind, a, b in find_secrets(text)}
    assert found["signed_token"] == token and found["private_key"].replace("\n", "") == key
    assert found["access"] == "AKIA" + "Z" * 16 and found["hex"] == "0a" * 12
    assert [text[a:b] for k, a, b in find_secrets(text) if k == "assign"][0] == "Password = 'hunter2222"
    broken = key[:4] + "QUFB" + key[8:]  # no longer starts with a version
    assert "private_key" not in {k for k, *_ in find_secrets(broken)}
    docs = documents(spark, [*ODD_TEXTS, text])
    assert [len(r.secrets) for r in scan_secrets(docs).orderBy("doc_id").collect()] == [0] * 8 + [len(find_secrets(text))]
    masked = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert [masked[i] for i in range(8)] == ODD_TEXTS and find_secrets(masked[8]) == []
    assert masked[8].startswith("é [secret] then\n[secret]\n[secret]")


def test_keys_as_files_hold_them():
    # Invented keys: none of them opens anything.
    number, name = _der(2, b"\x11" * 64), _der(6, bytes.fromhex("2a864886f70d01050d"))
    dsa = _der(0x30, _der(2, b"\0"), *[number] * 5)
    encrypted = _der(0x30, _der(0x30, name, _der(0x30)), _der(4, b"\x77" * 90))
    signature = _der(0x30, _der(0x30, _der(6, b"\x60\x86\x48")), _der(4, b"\x77" * 90))
    for value, secret in ((dsa, True), (encrypted, True), (signature, False)):
        key = base64.b64encode(value).decode()
        lines = [key[i : i + 64] for i in range(0, len(key), 64)]
        for text in (json.dumps({"key": "\n".join(["-----BEGIN-----", *lines, "-----END-----"])}),
                     "key: |\n" + "".join(f"    {line}\r\n" for line in lines), f"/{key}"):
            found = [text[a:b] for kind, a, b in find_secrets(text) if kind == "private_key"]
            assert [re.sub(r"\s|\\n", "", f) for f in found] == [key] * secret


@pytest.mark.parametrize("part", ["eyJ", "eyJ.", "token ", " ", "M", "MII\n", "30"])
def test_secrets_in_long_hostile_texts(part):
    start = time.monotonic()
    assert {kind for kind, *_ in find_secrets(part * (1_000_000 // len(part)))} <= {"hex"}
    assert time.monotonic() - start < 20


def test_licenses(spark):
    mit = KNOWN_TEXTS[0][1]
    changed = "The MIT Licence\n\n© 2020 Someone\n\n" + mit.upper().replace(",", " ")
    texts = [*ODD_TEXTS, mit, changed, mit + " But not really.", "Intro\n Released under the MIT License.\r\nend"]
    got = [tuple(r) for r in find_licenses(documents(spark, texts)).where("license = 'MIT'").collect()]
    assert {(8, "MIT", 0), (9, "MIT", 0), (11, "MIT", 2)} <= set(got)
    assert not [r for r in got if r[0] == 10 and r[2] == 0]


@pytest.mark.skipif(not os.path.isdir("/usr/share/common-licenses"), reason="needs the licence texts of the system")
def test_whole_licence_texts(spark):
    names = sorted(os.listdir("/usr/share/common-licenses"))
    texts = [open(f"/usr/share/common-licenses/{name}", encoding="utf-8").read() for name in names]
    mit = KNOWN_TEXTS[0][1]
    texts += [f"{line}\n\n{mit}" for line in ("Copyright (c) Jane Doe", "Copyright (c) Jane Doe 2020", "Copyright 2020 Jane", "© Jane")]
    docs = documents(spark, texts)
    found = {r.doc_id: r.license for r in find_licenses(docs).where("line = 0").collect()}
    assert set(found) == set(range(len(texts)))
    assert all(found[i][:3] in (name[:3], "LGP") for i, name in enumerate(names)) and found[len(names)] == "MIT"


def test_main_text(spark):
    page = ("<html><head><title>t</title><script>var x='</p>'</script></head><body class=with-sidebar><nav>Menu</nav>"
            "<div class='col{n}'><h1>A &amp; B</h1><p>First <b>long</b>\n paragraph of text.<br><p>Second &eacute;&#233;"
            " one<div class='ad'>Buy</div><form>Name</form><div id=comments><p>{c}</div></div><footer>(c)</footer>")
    rows = [(i, f"http://h.org/{i}", page.format(n=i, c="comment " * 40), "x") for i in range(5)]
    rows += [(5, None, None, "x"), (6, "http://h.org/6", "", "x"), (7, "no address", "plain text", "x"), (8, "http://h.org/8", "<p", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    want = "A & B\nFirst long paragraph of text.\nSecond éé one"
    assert got == {i: want for i in range(5)} | {5: "", 6: "", 7: "plain text", 8: ""}
    assert extract_main_text(pages.limit(0)).count() == 0


def page_texts(spark, bodies):
    rows = [(i, "http://h.org/", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in extract_main_text(pages).orderBy("page_id").collect()]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_article_in_several_containers(spark, tag):
    page = f"<{tag}><h1>Title</h1><div class=lead>Lead</div><div class=body>{'long text ' * 30}</div></{tag}>"
    assert page_texts(spark, [page] * 3) == ["Title\nLead\n" + ("long text " * 30).strip()] * 3


def test_host_with_two_templates(spark):
    short = "<div class=summary>" + "whole article " * 20 + "</div>"
    long = "<article><div class=summary>Abstract</div><div class=text>" + "other article " * 20 + "</div></article>"
    bare = "<div class=summary>Abstract</div><div class=text>" + "other article " * 20 + "</div>"
    got = page_texts(spark, [short] * 6 + [long, bare])
    assert got[0] == ("whole article " * 20).strip()
    assert got[6:] == ["Abstract\n" + ("other article " * 20).strip()] * 2


def test_layout_names_around_the_article(spark):
    text = "<p>" + "the article " * 20 + "</p><div class=sidebar>Links</div><div class=post-comments>Comment</div>"
    pages = [f"<div class='content has-sidebar'>{text}</div>", f"<article class='post comments-open'>{text}</article>"]
    assert page_texts(spark, pages) == [("the article " * 20).strip()] * 2


@pytest.mark.parametrize("html, text", [
    ('<h2 id="related-work">Related work</h2>', "Related work"),
    ('<h2 id="search">Search trees</h2>', "Search trees"),
    ('<p class="ad-hoc">Made for this.</p>', "Made for this."),
    ("<header><h1>Title</h1><p>By someone</p></header>", "Title"),
    ("<p title=it's>One two. Don't stop.</p>", "One two. Don't stop."),
    ("<p class=ad>Buy this</p>", None),
    ("</ >a <3 b</p", "a <3 b"),
])
def test_article_parts(html, text):
    words = "Many words of the article stand here. " * 5
    blocks = read_blocks(f"<header><h1>Site</h1></header><article><p>{words}</p>{html}")
    assert [block[1] for block in blocks] == [words.strip(), *([text] if text else [])]


@pytest.mark.parametrize("part", ["<a ", "<div>x", "<script></script", "<a b='", "<!", "<b></p>", "&", "<p>x"])
def test_long_hostile_pages(part):
    start = time.monotonic()
    blocks = read_blocks(part * (1_000_000 // len(part)))
    text = article_text(blocks, [], 0.7)
    assert time.monotonic() - start < 20
    assert text.count("x") == ("x" in part) * (1_000_000 // len(part))


def test_url_verdicts(spark):
    rules = (("allow", "org/"), ("block", "bad.org/x/"), ("allow", "a.com/good/"), ("block", "a.com/spam/list/"))
    urls = ["HTTP://Sub.BAD.org/x/1?q", "http://bad.org/xy", "http://notbad.org", None, "nothing", "http://a.com/other/1"]
    urls += [f"http://a.com/spam/list/{i}" for i in range(60)] + [f"http://a.com/good/{i}" for i in range(60)]
    urls += ["http://a.com/spam/else", "http://a.com/spam/9"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got[0] == ("sub.bad.org", "/x/1", "bad.org/x/", "block") and got[1][2:] == ("org/", "allow")
    assert got[2] == ("notbad.org", "", None, "allow") and got[3] == got[4] == ("", "", None, "allow")
    assert got[5][3] == "allow"
    # The branch's labelled addresses are all blocked, so others in it are too.
    assert [got[i][3] for i in (len(urls) - 2, len(urls) - 1)] == ["block", "block"]
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_templates_of_other_hosts_and_labels_decide(spark):
    # Made-up addresses: only those of a.com have rules, and c.com has labels.
    rules = (("allow", "a.com/news/"), ("block", "a.com/promo/"))
    urls = [f"http://a.com/{part}/{i}" for part in ("news", "promo") for i in range(40)]
    asked = {f"http://{host}/{part}/{i}": part == "promo" or (host, part) == ("c.com", "shop")
             for host in ("b.net", "c.com") for part in ("news", "promo", "shop") for i in range(20)}
    pages = spark.createDataFrame(list(enumerate([*urls, *asked])), "page_id long, url string")
    labels = spark.createDataFrame([(f"http://c.com/shop/{i}", True) for i in range(100, 160)]
                                   + [(f"http://d.org/shop/{i}", False) for i in range(60)], "url string, blocked boolean")
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules, labels=labels).collect()}
    assert {url: got[i] == "block" for i, url in enumerate(asked, len(urls))} == asked


def test_toxicity_sees_through_disguise(spark):
    # Invented insults stand for real ones.
    bad, texts, labels = ["snorfle", "gribbletwit"], [], []
    for i in range(400):
        toxic = i % 4 == 0
        texts.append(" ".join(words(40, i) + [bad[i % 8 // 4]] * toxic))
        labels.append((i, int(toxic)))
    labels += [(None, 1), (3, None), (0, 1)]
    docs = documents(spark, texts)
    model = train_toxicity(docs.where("doc_id < 300"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = score_toxicity(docs, model).where("doc_id >= 300").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored) >= 98
    for text, toxic in (("you sn0rfl3", True), ("s n o r f l e you", True), ("grrribbletwit!", True), ("a river", False), ("", False), (None, False)):
        assert (model.score(text) >= 0.5) == toxic, text
    none = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert none.score("snorfle") < 0.01


def test_toxicity_learns_from_every_example(spark):
    # Invented insults, each in three of 30,000 labelled documents.
    bad = F.concat(F.lit("insult"), F.translate((F.col("id") % 12).cast("string"), "0123456789", "abcdefghij"))
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 36, bad).otherwise("a quiet river").alias("text")
    )
    model = train_toxicity(docs, docs.select("doc_id", (F.col("doc_id") < 36).cast("int").alias("toxic")))
    assert {f"insult{x}" for x in [*"abcdefghij", "ba", "bb"]} <= set(model.weights)
    assert model.score("insultc") > 0.5 > model.score("a quiet river")


def test_toxicity_moves_only_labelled_texts(spark, monkeypatch):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'a quiet river' AS text")
    listed = docs.where("doc_id % 100 = 0").select("doc_id")
    kept = {r.doc_id for r in toxicity._with_listed_ids(docs, listed).collect()}
    assert set(range(0, 20_000, 100)) <= kept and len(kept) < 4000
    steps = []
    monkeypatch.setattr(toxicity, "stored", lambda df, name: steps.append(df) or stored(df, name))
    # Ids of another whole-number type, each labelled twice.
    labels = listed.union(listed).selectExpr("CAST(doc_id AS INT) AS doc_id", "CAST(doc_id % 200 = 0 AS INT) AS toxic")
    train_toxicity(docs, labels)
    assert steps[0].count() == 200
    # The same join at every size.
    assert "SortMergeJoin" in steps[0]._jdf.queryExecution().executedPlan().toString()


def tokens_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def plain_model(texts):
    """log10 probability of a token after two others, from dictionaries of all n-grams."""
    counts, followers = Counter(), {}
    for text in texts:
        tokens = [None, None, *tokens_of(text)]
        counts.update(tokens[2:])
        for u, v, w in zip(tokens, tokens[1:], tokens[2:]):
            for context in ((v,), (u, v)):
                followers.setdefault(context, Counter())[w] += 1
    total = sum(counts.values())
    size = total + len(counts) + 1

    def after(context, word, otherwise):
        seen = followers.get(context, {})
        p = {w: 2 ** (-0.1 * math.ceil(-10 * math.log2((n - 0.75) / sum(seen.values())))) for w, n in seen.items()}
        return p.get(word, 0) + (1 - sum(p.values())) * otherwise

    def score(u, v, w):
        return math.log10(after((u, v), w, after((v,), w, (counts[w] + 1) / size)))

    return counts, score


@pytest.mark.parametrize("share, shard_bytes", [(2.5e-7, 1 << 24), (1e-3, 20_000)])
def test_language_model_equals_a_plain_one(spark, share, shard_bytes):
    phrase = " ".join(words(12, 5))
    texts = [*ODD_TEXTS[:-1], " ".join(words(900, 1)), *(f"{phrase} {' '.join(words(9, i))} rare{i // 2}" for i in range(40))]
    counts, score = plain_model([t for i, t in enumerate(texts) if i % 5])
    total = sum(counts.values())
    found = score_texts(documents(spark, texts), F.col("doc_id") % 5 != 0, share, shard_bytes).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        w = tokens_of(texts[r.doc_id])
        base = sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(counts[x] > 0 for x in w), total)
        assert r.base_score == pytest.approx(base)
        assert r.score == pytest.approx(sum(map(score, [None, None, *w], [None, *w], w)), rel=1e-6)


@pytest.mark.parametrize("share, shard_bytes, class_tokens", [(1e-2, 500, 20), (1.0, 2000, 5)])
def test_text_scores_do_not_depend_on_what_counts_as_frequent(spark, share, shard_bytes, class_tokens):
    texts = [" ".join(["so", "so", w, "on and on", f"rare{i // 3}"] * (1 + i % 4)) for i, w in enumerate(words(80, 7))]
    _, score = plain_model([t for i, t in enumerate(texts) if i % 5])
    for r in score_texts(documents(spark, texts), F.col("doc_id") % 5 != 0, share, shard_bytes, class_tokens).collect():
        w = tokens_of(texts[r.doc_id])
        assert r.score == pytest.approx(sum(map(score, [None, None, *w], [None, *w], w)), rel=1e-6)


def test_language_model_on_repeated_rows_and_without_training(spark):
    docs = documents(spark, ODD_TEXTS)
    twice = docs.union(docs)
    found = score_texts(twice, F.lit(True)).collect()
    assert len(found) == 2 * len(ODD_TEXTS) and len(set(found)) == len(ODD_TEXTS)
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(tokens_of(t)) for i, t in enumerate(ODD_TEXTS)}
    unknown = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert len(unknown) == len(ODD_TEXTS) and {(r.n_known, r.train_tokens, r.score) for r in unknown} == {(0, 0, 0.0)}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_frequent_words_are_split_and_still_counted(spark):
    texts = [" ".join(["the", w, "the the"] * 5) for w in words(60, 3)]
    docs = documents(spark, texts)
    whole, split = (
        {r.doc_id: r for r in score_texts(docs, F.lit(True), class_tokens=n).collect()} for n in (10**6, 50)
    )
    for i, r in whole.items():
        assert split[i][:4] == r[:4] and split[i].base_score == pytest.approx(r.base_score)
        assert split[i].score > split[i].base_score
        assert split[i].score == pytest.approx(r.score)


@pytest.mark.parametrize("n, top", [(0, 1), (1, 1), (500, 600), (500, 10**14)])
def test_elias_fano_finds_what_it_holds(n, top):
    pick = np.random.default_rng(n)
    values = np.unique(pick.integers(0, top, n, dtype=np.uint64))
    coded, asked = EliasFano.of(values), pick.integers(0, 2 * top, 300, dtype=np.uint64)
    assert (coded[np.arange(len(values))] == values).all()
    places = {int(v): i for i, v in enumerate(values)}
    for wanted in (values, asked):
        assert coded.find(wanted).tolist() == [places.get(int(v), -1) for v in wanted]


def test_scores_do_not_depend_on_partitions(spark):
    docs = documents(spark, [f"one phrase that returns {i}" for i in range(12)])
    whole, split = (
        {r.doc_id: r.score for r in score_texts(docs.repartitionByRange(n, "doc_id"), F.lit(True)).collect()}
        for n in (1, 12)
    )
    assert split == pytest.approx(whole)
