"""Training corpus from raw documents: good texts, one of each group of near duplicates, none that
holds benchmark items, private data replaced, encoded as token ids.

Each stage reads what the one before it wrote, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontamination, near_duplicates, privacy, quality
from tessera.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def replace_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Surrogate names may be longer or shorter, so ``n_chars`` is taken anew."""
    kind = docs.schema["n_chars"].dataType
    return privacy.replace_private_data(docs, key="corpus").withColumn("n_chars", F.length("text").cast(kind))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with the column ``tokens``, from which the text can be decoded again."""
    return bpe.encode_texts(docs, bpe.read_vocabulary())


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("private_data", replace_private_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage applied to ``documents``, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), name)
    return docs
