"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it left and returns those it keeps,
with the columns of the documents table; the last one returns packed sequences. ``run``
writes every stage's result to the shared checkpoint folder and reads it again, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.llm import contamination, neardup, packing, quality, repeats
from deedline.llm.queries import with_contamination, with_verdict
from deedline.llm.tokens import vocabulary_path
from deedline.session import checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with enough words that are neither repetitive nor noise."""
    whole = docs.select(F.col("text"), F.struct(*docs.columns).alias("row"))
    return with_verdict(quality.text_statistics(whole, carry=("row",))).where("kept").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group that shares 80 % of its five-word shingles."""
    groups = neardup.near_duplicate_groups(docs, width=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without the strings of 100 bytes that occur earlier; documents without any rest go."""
    left = repeats.without_repeats(docs).where(F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    whole = docs.select(F.col("text"), F.struct(*docs.columns).alias("row"))
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return with_contamination(contamination.find_passages(whole, benchmark, carry=("row",))).where("not contaminated").select("row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of 1,024 token ids, as pieces of documents."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated strings", repeated_strings),
    ("benchmark passages", benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a store."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
