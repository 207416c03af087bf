"""The corpus operators over a store's tables, with their production parameters.

Each function takes the session and the folder of the tables, and returns one row per
document (or per piece of one) with short, comparable columns in place of texts and ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.llm import contamination, exactdup, language, neardup, ngrams, packing, passages, periodic, prefixtree, quality, repeats, tokenfiles, toxicity
from deedline.llm.tokens import vocabulary_path
from deedline.session import checkpoint_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(parts: int) -> F.Column:
    """A document's fold for held-out evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 ids: one row per piece."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").select("doc_id", "toxic").where(_fold(4) != 2)
    model = toxicity.fit_toxicity_model(docs.join(labels, "doc_id"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    return with_verdict(quality.text_statistics(_table(spark, root, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "zstd_ratio"
    )


def with_verdict(statistics: DataFrame) -> DataFrame:
    """Adds ``base_failed`` (under 20 words, or over 30 % of them in repeated windows) and ``kept``."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return statistics.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("compression_ok"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found, and the verdict."""
    found = contamination.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return with_contamination(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated"
    )


def with_contamination(found: DataFrame) -> DataFrame:
    """Adds ``n_hit`` and ``contaminated``: a twentieth of the words or more lie in matches."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"])
    return found.withColumn("n_hit", hit).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.fit_language_model(docs.where(_fold(3) != 1))
    found = language.predict_language(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), F.col("probability").alias("score"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of all documents to the shared folder and read them back."""
    folder = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    tokenfiles.write_token_files(_table(spark, root, "documents"), folder, vocabulary_path())
    return tokenfiles.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the first of each is kept."""
    groups = neardup.near_duplicate_groups(_table(spark, root, "documents"), width=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that occur earlier."""
    cleaned = repeats.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"])
    return cleaned.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well the rest of the corpus predicts each document, word by word."""
    return ngrams.score_documents(_table(spark, root, "documents"))


def fuzzy_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier one, small edits allowed."""
    return passages.fuzzy_passages(_table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text; the last of each is kept."""
    groups = exactdup.exact_duplicates(_table(spark, root, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


#: What :func:`exact_copies` returns, as DuckDB SQL over the documents.
EXACT_COPIES_SQL = """
WITH t AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM t WINDOW same AS (PARTITION BY text)
"""


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix tree of all conversations: one row per distinct opening.

    ``saved_tokens`` counts bytes of text, and ``ends_sha256`` stands for the list of
    conversations that end with the opening.
    """
    steps = prefixtree.conversation_steps(turns, conversations)
    nodes = prefixtree.tree_nodes(steps).join(prefixtree.end_digests(steps), "node", "left")
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def repeating_stretches(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document: their number, the one with most periods, and digests."""
    found = periodic.find_periodic_runs(docs)
    more = lambda best, run: best["period"].isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    nothing = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    found = found.withColumn("most", F.aggregate("runs", nothing, lambda best, run: F.when(more(best, run), run).otherwise(best)))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
