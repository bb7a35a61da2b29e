"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`. Every stage but the last is a filter that
returns the retained documents unchanged, with all their columns. Null text is treated as empty,
and both deduplication stages collapse duplicate rows to one. Different texts with the same id or a
null id are evaluated independently. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from linernotes.llm.columns import text_hash, text_or_empty
from linernotes.llm.exact_dedup import exact_duplicates
from linernotes.llm.known_languages import fit_ngram_coverage_model
from linernotes.llm.language_id import fit_language_model, has_letter, training_sample
from linernotes.llm.packing import pack_documents
from linernotes.llm.queries import (
    BYTE_PAIR_MODEL,
    is_held_out,
    piece_manifest,
    read_documents,
    tokenizer_file,
)
from linernotes.llm.secret_scan import scan_secrets
from linernotes.llm.shared_ids import deduplicate_documents, filter_by_key
from linernotes.llm.simhash import near_duplicates
from linernotes.sources.scratch import stage

# Short text in an unknown script scores below this threshold, while even a single known word scores
# above it. Longer text in an unknown language can also exceed it, and is caught by n-gram coverage.
MIN_LANGUAGE_SCORE = 0.1


def _drop_rejected(
    docs: DataFrame, digest: Column, rejected_keys: DataFrame
) -> DataFrame:
    """Anti-join the documents against `rejected_keys` on document id and `digest`.

    The keys are materialized first, so Spark knows their size before deciding to shuffle the text.
    """
    rejected_keys = stage(
        rejected_keys.withColumn("doc_id", col("doc_id").cast("long"))
    )
    return filter_by_key(
        docs, [col("doc_id").cast("long"), digest], rejected_keys, "left_anti"
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    If there is no labelled training data, keep every document that contains a letter.
    """
    train_docs = docs.filter(~is_held_out())
    model = fit_language_model(train_docs)
    if not model.languages:
        return docs.filter(has_letter(col("text")))
    coverage_model = fit_ngram_coverage_model(training_sample(train_docs))
    return docs.filter(coverage_model.accepts(col("text"), model, MIN_LANGUAGE_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    duplicates = (
        exact_duplicates(docs).filter("NOT kept").select("doc_id", "text_sha256")
    )
    return _drop_rejected(
        deduplicate_documents(docs), sha2(text_or_empty(), 256), duplicates
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    clusters = near_duplicates(docs, shingle_words=3, max_distance=2)
    duplicates = clusters.filter("NOT kept").select("doc_id", "text_hash")
    return _drop_rejected(deduplicate_documents(docs), text_hash(), duplicates)


def drop_leaking_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by the secret scan."""
    scanned = scan_secrets(
        docs.select("doc_id", text_hash(), "text"), ["doc_id", "text_hash"]
    )
    return _drop_rejected(
        docs, text_hash(), scanned.filter(size("findings") > 0).drop("findings")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences of up to 2048 tokens, and return the manifest."""
    return piece_manifest(pack_documents(docs, tokenizer_file(BYTE_PAIR_MODEL)))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", drop_leaking_documents),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
