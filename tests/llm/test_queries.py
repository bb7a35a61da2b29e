"""Tests for the named queries and the corpus pipeline on sample, handcrafted and empty tables."""

import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from linernotes.llm import queries
from linernotes.llm.__main__ import main
from linernotes.sources.scratch import stage
from tests.llm.corpus import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
OTHER_QUERIES = [
    queries.piece_round_trip,
    queries.near_copies,
    queries.nearest_embeddings,
    queries.repeated_passages,
    queries.packed_sequences,
    queries.language_predictions,
    corpus_pipeline.run,
]


def digest(data):
    return sha256(data).hexdigest()


def write_data_folder(spark, data_dir, documents=(), pages=()):
    tables = {
        "documents": (documents, DOCUMENT_SCHEMA),
        "pages": (pages, "page_id long, url string"),
        "embeddings": ([], "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    return write_data_folder(spark, tmp_path_factory.mktemp("no_rows"))


def test_exact_copies_matches_reference_sql(spark, medium_data):
    conn = duckdb.connect()
    conn.read_parquet(f"{medium_data}/documents.parquet").create_view("documents")
    expected = conn.sql(queries.EXACT_COPIES_SQL).fetchall()
    assert sorted(queries.exact_copies(spark, medium_data).collect()) == sorted(
        expected
    )


def test_exact_copies_matches_reference_sql_with_nulls_and_duplicates(spark, tmp_path):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (3, None),
        (3, ""),
        (1, "c"),
    ]
    data_dir = write_data_folder(
        spark, tmp_path, [(*row, None, None, None) for row in rows]
    )
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    expected = conn.sql(queries.EXACT_COPIES_SQL).fetchall()
    assert Counter(
        map(tuple, queries.exact_copies(spark, data_dir).collect())
    ) == Counter(expected)


def test_cli_writes_query_result(spark, small_data, tmp_path):
    main(["url_verdicts", small_data, f"{tmp_path}/out"])
    n_pages = spark.read.parquet(f"{small_data}/pages.parquet").count()
    assert spark.read.parquet(f"{tmp_path}/out").count() == n_pages


def test_predicts_held_out_languages_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs_df = queries.read_documents(spark, medium_data)
    true_labels = dict(docs_df.select("doc_id", "lang").collect())
    masked_lang = when(queries.is_held_out(), "leak").otherwise(col("lang"))
    docs_df.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = queries.language_predictions(spark, str(tmp_path)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_keeps_only_known_languages_regardless_of_text_length(spark, small_data):
    sample_df = queries.read_documents(spark, small_data).select(
        "doc_id", "text", "lang"
    )
    rows = sorted(sample_df.collect())
    rng = random.Random(0)
    # The random strings and the two sentences are synthetic test data.
    alphabets = ["abcdefghijklmnopqrstuvwxyz    ", [*map(chr, range(0x4E00, 0xA000))]]
    unknown_texts = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in (30, 300, 70_000)
    ]
    unknown_texts += [
        "Hyvää huomenta, tänään on kaunis päivä ja aurinko paistaa järven yllä."
    ]
    unknown_texts += [
        "Wczoraj wieczorem poszliśmy z przyjaciółmi do kina, żeby obejrzeć nowy film."
    ]
    english = " ".join(row.text for row in rows if row.lang == "en")
    known_texts = ["the", "und", english, " ".join(row.text for row in rows)]
    known_texts += [
        f"{unknown_texts[-1]} {english[:500]}",
        "1 " * 50_000 + english[:200],
    ]
    extra_rows = [
        (-1 - i, text, None) for i, text in enumerate(known_texts + unknown_texts)
    ]
    docs_df = sample_df.union(spark.createDataFrame(extra_rows, sample_df.schema))
    actual = (
        corpus_pipeline.keep_known_languages(spark, docs_df, small_data)
        .select("doc_id")
        .collect()
    )
    assert {row.doc_id for row in actual} == {
        row[0] for row in rows + extra_rows[: len(known_texts)]
    }


def test_each_stage_drops_exactly_its_injected_rows(spark, small_data):
    sample_df = (
        queries.read_documents(spark, small_data)
        .filter("n_chars > 400")
        .orderBy("doc_id")
    )
    # The first words of a text with a varied vocabulary, with digits removed, pass every filter.
    clean_docs = {
        row.text[:40]: (
            row.doc_id,
            " ".join(re.findall(r"[^\W\d]+", row.text)[:90]),
            row.lang,
        )
        for row in sample_df.collect()
        if len(set(row.text.split()[:90])) > 40
    }
    rows = list(
        {
            text: (doc_id, text, lang) for doc_id, text, lang in clean_docs.values()
        }.values()
    )
    (_, first_text, lang), (_, second_text, _) = rows[:2]
    # The password is a dummy value.
    injected_rows = {
        "language_id": [
            (900, None, None),
            (901, "12 34", lang),
            (902, "漢字だけの文章です", None),
        ],
        "exact_dedup": [(-1, first_text, lang), (None, first_text, None)],
        "simhash_near_dedup": [(903, second_text.replace(" ", "  "), None)],
        "secret_scan": [(904, f"{first_text[:200]} password=made-up-for-a-test", lang)],
    }
    all_rows = [
        *rows,
        rows[3],
        *(row for group in injected_rows.values() for row in group),
    ]
    docs_df = table(spark, [(*row, None, None) for row in all_rows], DOCUMENT_SCHEMA)
    columns = docs_df.columns
    expected_ids = {row[0] for row in all_rows}
    for stage_name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, small_data))
        expected_ids -= {row[0] for row in injected_rows[stage_name]}
        assert docs_df.columns == columns
        assert {row.doc_id for row in docs_df.collect()} == expected_ids, stage_name
    assert sorted(row[:3] for row in docs_df.collect()) == sorted(rows)
    output_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, small_data).collect()
    assert {row.doc_id for row in output_rows} == expected_ids


@pytest.mark.parametrize(
    "stage_name, dropped",
    [
        ("exact_dedup", [(None, "one two"), (1, "three four"), (1, "three four")]),
        (
            "simhash_near_dedup",
            [(None, "one two"), (1, "three four"), (2, "three four")],
        ),
        (
            "secret_scan",
            [(1, "token=made-up-for-a-test"), (None, "secret=made-up-for-a-test")],
        ),
    ],
)
def test_filters_texts_with_same_id_independently(
    spark, as_if_large, stage_name, dropped
):
    # The token and the secret are dummy values.
    rows = [
        (1, "one two"),
        (1, "three four"),
        (1, "three four"),
        (1, "token=made-up-for-a-test"),
    ]
    rows += [(None, "one two"), (None, "five six"), (None, "secret=made-up-for-a-test")]
    rows += [(None, None), (2, "three four")]
    docs_df = table(spark, rows, "doc_id long, text string")
    filtered_df = dict(corpus_pipeline.STAGES)[stage_name](spark, docs_df, "")
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(rows) - Counter(
        dropped
    )
