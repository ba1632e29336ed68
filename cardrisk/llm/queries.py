"""Corpus jobs over a tables folder with ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Each takes ``(spark, tables_dir)``. Those over ``documents`` return one row per
document, except the search, which returns the best documents of each item.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import (decontamination, exact_dedup, hard_negatives, jaccard_join, katz_collection,
                          language_id, lexical_search, line_dedup, mixing, quality, token_counts, toxicity, url_filter)
from cardrisk.llm.url_filter import Rule
from cardrisk.sources.tables import read_table

#: Sites whose pages are kept or left out whatever they look like; the longest rule that fits decides.
SITE_RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
              Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def _fold(folds: int) -> Column:
    """The fold of a document, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop every line found in ten documents or more; report counts and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    bitmaps = line_dedup.keep_bitmaps(docs, min_documents=10, keep_first=False)
    return line_dedup.drop_lines(docs, bitmaps).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def mix_to_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose how often each document is used so that sources mix 5 : 2 : 1 in a corpus of 150% the words."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), (5, 2, 1), share=1.5, most_copies=2)


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much of each document repeats ten-word passages of benchmark items."""
    found = decontamination.contamination(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents of identical text; the largest id of each group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


def rate_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model fitted on the labels outside fold 0 of 5."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels.where(_fold(5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_with_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of three words at a time, learnt from the documents outside fold 1 of 5."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return katz_collection.score_collection(docs, _fold(5) != 1).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the documents outside fold 1 of 3."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit_languages(docs.where(_fold(3) != 1))
    return (docs.select("doc_id", (_fold(3) == 1).alias("held_out"),
                        language_id.identify_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every document under the 32k-piece vocabulary in the folder TOKENIZER_DIR names.

    Counts are approximate: pieces are scored by their rank in the vocabulary
    instead of being merged, which gives the same count for about 95% of words.
    """
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"),
                                     os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def rate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality with a model fitted on the labels outside fold 2 of 4."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = quality.fit_quality(docs, labels.where(_fold(4) != 2))
    return (docs.select("doc_id", (_fold(4) == 2).alias("held_out"),
                        quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose three-word shingles overlap by 90% or more."""
    return jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def search_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten documents that match each benchmark item best by the words they share."""
    return lexical_search.rank_documents(read_table(spark, tables_dir, "documents"),
                                         read_table(spark, tables_dir, "benchmark"), k=10)


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address, with the site rules first."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "chance")


def mine_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find rows of another label that score 30% to 90% of each positive, for every hundredth vector as anchor.

    Vectors become whole numbers of 1/256. The label of every seventh row moves
    on by one first. Rows with missing or infinite components take no part.
    """
    rows = read_table(spark, tables_dir, "embeddings").where(~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    vectors = rows.select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return hard_negatives.mine_negatives(vectors, F.col("vec_id") % 100 == 0, positives=5, negatives=10, lowest=30,
                                         highest=90)
