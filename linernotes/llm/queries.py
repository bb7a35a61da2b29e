"""Named queries that run the corpus operators on a data directory with production settings.

Each takes `(spark, data_dir)` and reduces its operator's texts, ids or spans to counts and digests.
Tokenizer files are read from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    when,
)

from linernotes.llm import sentence_pieces
from linernotes.llm.chunks import TOKEN_ID_DTYPE
from linernotes.llm.exact_dedup import exact_duplicates
from linernotes.llm.hamming_search import find_nearest_neighbors, binary_quantize
from linernotes.llm.language_id import fit_language_model
from linernotes.llm.license_templates import BASE_TEMPLATES
from linernotes.llm.licenses import scan_licenses
from linernotes.llm.packing import pack_documents
from linernotes.llm.repeats import remove_duplicate_substrings
from linernotes.llm.simhash import near_duplicates
from linernotes.llm.url_filters import (
    JUNK_RULES,
    SITE_RULES,
    filter_urls,
    build_rule_table,
)
from linernotes.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"

# DuckDB SQL equivalent of `exact_copies`.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(text) AS text_sha256
FROM (SELECT DISTINCT doc_id, coalesce(text, '') AS text FROM documents)
WINDOW copies AS (PARTITION BY text)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the `documents` table in `data_dir`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file on the machine that submits the job."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the positions of base template matches."""

    def join_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        join_labels(base_matches).alias("base_labels"),
        join_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and decoded text."""
    model_path = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    return sentence_pieces.round_trip(
        read_documents(spark, data_dir), model_path
    ).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linked at Hamming distance <= 2."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    components = near_duplicates(read_documents(spark, data_dir))
    return components.select("doc_id", fingerprint_hex, "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL filter verdict and the site `rule` or `junk_rule` that decided it."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    is_site_rule = col("priority") > 0
    return filter_urls(pages, build_rule_table(spark, SITE_RULES + JUNK_RULES)).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("junk_rule"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 20th vector by Hamming distance on sign bits."""
    codes = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        col("vec_id").alias("id"), binary_quantize(col("embedding")).alias("code")
    )
    return find_nearest_neighbors(codes, codes.filter(col("id") % 20 == 0))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining text."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def piece_manifest(pieces: DataFrame) -> DataFrame:
    """Return each packed piece's source span and sequence position, with a checksum of its ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of up to 2048 tokens and return the piece manifest."""
    model_path = tokenizer_file(BYTE_PAIR_MODEL, tokenizer_dir)
    return piece_manifest(pack_documents(read_documents(spark, data_dir), model_path))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out split."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out()))
    predictions = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.predict(col("text")).alias("best"),
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "best.lang AS lang_pred", "best.score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    return exact_duplicates(read_documents(spark, data_dir))
