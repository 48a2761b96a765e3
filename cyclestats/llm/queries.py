"""The corpus operators over the tables of a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestats.llm.html import extract_main_text
from cyclestats.llm.language_model import score_texts
from cyclestats.llm.licenses import find_licenses
from cyclestats.llm.near_duplicates import near_duplicates as find_near_duplicates
from cyclestats.llm.packing import pack_documents
from cyclestats.llm.phrases import find_passages
from cyclestats.llm.secrets import scan_secrets
from cyclestats.llm.sharding import shard_documents
from cyclestats.llm.toxicity import score_toxicity, train_toxicity
from cyclestats.llm.urls import judge_urls
from cyclestats.llm.vectors import nearest_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents are (line 0) or name in one of their lines."""
    return find_licenses(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    texts = extract_main_text(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def held_out():
    """Documents that no toxicity score is learned from: a fifth, by their id's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels that aren't held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the rule that said so."""
    return judge_urls(_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of up to 1024 tokens, with a checksum of their ids.

    The tokenizer's file is `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(_table(spark, data_dir, "documents"), tokenizer)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their distinct runs of four words."""
    return find_near_duplicates(_table(spark, data_dir, "documents"), words=4)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern and where all findings are."""
    found = scan_secrets(_table(spark, data_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    by_pattern = F.filter("secrets", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each document's words stand in a passage of ten words of a benchmark item."""
    found = find_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (covered > 0).alias("contaminated"),
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a language model of six sevenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(docs, ~F.coalesce(held_out, F.lit(False)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by exact integer inner product."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of eight shards that hold nearly the same number of bytes."""
    return shard_documents(_table(spark, data_dir, "documents"), 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
