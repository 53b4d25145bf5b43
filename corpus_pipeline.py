"""Prepare a text corpus for language-model training, stage by stage.

Toxic texts go, then exact and near duplicates; passages of benchmark items are cut out, and
what remains is encoded. Each stage works on what the one before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.llm.bpe import encode_texts
from clinimerge.llm.common import checkpoint, documents, tokenizer_file
from clinimerge.llm.decontamination import remove_passages
from clinimerge.llm.exact_dedup import drop_exact_duplicates
from clinimerge.llm.near_duplicates import drop_near_duplicates
from clinimerge.llm.toxicity import drop_toxic


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic texts, judged by what the ``labels`` table marks."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the ``benchmark`` table out of the texts; the recorded length follows."""
    cut = remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return cut.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the document's text as they give it back."""
    return encode_texts(docs, tokenizer_file(None)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", keep_clean),
    ("exact_duplicates", keep_distinct),
    ("near_duplicates", keep_dissimilar),
    ("decontamination", cut_benchmark),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs
