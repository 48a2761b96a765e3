"""The stages from raw documents to packed sequences, on odd rows and clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.rows import ODD_TEXTS, documents, words


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up labels and benchmark items."""
    at = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, 1, int(i >= 100)) for i in range(60, 140)], "doc_id long, quality int, toxic int").write.parquet(
        f"{at}/labels.parquet")
    spark.createDataFrame([("b", " ".join(words(30, 9)))], "item_id string, text string").write.parquet(f"{at}/benchmark.parquet")
    return at


@pytest.fixture(scope="module")
def docs(spark):
    # "blorp" stands for an insult here; the password is invented.
    texts = [*ODD_TEXTS, "see " + " ".join(words(30, 9)), "password = hunter2222"]
    texts += [" ".join(words(50, i)) for i in range(len(texts), 100)]
    texts += [" ".join(words(50, i)) + " you blorp" * 3 for i in range(100, 140)]
    texts += [texts[20], texts[20] + " more"]
    rows = documents(spark, texts)
    return rows.union(rows.where("doc_id = 30")).withColumns(
        {"score": F.lit("s"), "copy": F.col("doc_id") * 2, "row_key": F.lit(7), "secrets": F.lit(None).cast("int")})


@pytest.mark.parametrize("name, gone", [
    ("toxicity", set(range(100, 140))), ("near_duplicates", {5, 140, 141}), ("benchmark", {8}), ("secrets", set())])
def test_stage(spark, folder, docs, name, gone):
    stage = dict(pipeline.STAGES)[name]
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    rows = result.collect()
    first_copy = {5: 4, 140: 20, 141: 20} if name == "near_duplicates" else {}  # any copy may stay
    assert {first_copy.get(r.doc_id, r.doc_id) for r in rows} == set(range(142)) - gone
    assert len(rows) == len({r.doc_id for r in rows}) + (name != "near_duplicates")
    assert all((r.score, r["copy"], r.row_key, r.secrets) == ("s", 2 * r.doc_id, 7, None) for r in rows)
    if name == "secrets":
        assert {r.text for r in rows if r.doc_id == 9} == {"[secret]"}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_packing(spark, folder, docs):
    pieces = pipeline.packed(spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == 142
    assert pipeline.packed(spark, docs.limit(0), folder).count() == 0
