"""Turns raw documents into packed training sequences, one written stage after another.

Each stage takes and returns whole documents, with all columns that the table has, whatever they are
called; only packing returns pieces. Null and empty texts are documents like others: clean, without
copies, passages or secrets. Empty tables go through.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestats.llm.components import stored
from cyclestats.llm.near_duplicates import near_duplicates
from cyclestats.llm.packing import pack_documents
from cyclestats.llm.phrases import find_passages
from cyclestats.llm.queries import held_out
from cyclestats.llm.secrets import redact_secrets
from cyclestats.llm.toxicity import score_toxicity, train_toxicity


def _row_key() -> Column:
    """Tells rows apart even where ids are null or repeat; equal rows share it."""
    return F.xxhash64("doc_id", "text")


def _numbered_columns(docs: DataFrame) -> DataFrame:
    """Names all columns but doc_id and text by number, so that a stage can add its own."""
    return docs.toDF(*(n if n in ("doc_id", "text") else f"column{i}" for i, n in enumerate(docs.columns)))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are likelier toxic than not, by the folder's labels.

    Repeated rows are judged alike, so all of them stay or go.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    model = train_toxicity(docs, labels)
    scored = score_toxicity(_numbered_columns(docs), model)
    return scored.where("score < 0.5").drop("score").toDF(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of copies and near copies, by runs of five words.

    Of rows that repeat with one id and text, one stays; rows without text all stay, each once.
    """
    keyed = _numbered_columns(docs).withColumn("row_key", _row_key())
    groups = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    kept = stored(groups.where("kept").select(F.col("doc_id").alias("row_key")).distinct(), "kept")
    same = Window.partitionBy("row_key").orderBy("row_key")
    one = keyed.join(kept, "row_key").withColumn("copy", F.row_number().over(same)).where("copy = 1")
    return one.drop("row_key", "copy").toDF(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item; repeated rows stay or go together."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_passages(docs.select(_row_key().alias("doc_id"), "text"), items)
    hit = stored(
        found.where("size(spans) > 0").select(F.col("doc_id").alias("row_key")).distinct(), "hit"
    )
    clean = _numbered_columns(docs).withColumn("row_key", _row_key()).join(hit, "row_key", "left_anti")
    return clean.drop("row_key").toDF(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks credentials and counts the characters anew; every row stays, repeated ones too."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024, by the tokenizer in TOKENIZER_DIR.

    Every row is packed, repeated ones too; a null text is an end token alone.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
