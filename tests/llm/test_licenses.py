import random
import re

import pytest

from linernotes.llm import licenses
from linernotes.llm.license_templates import (
    BASE_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from linernotes.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    assign_shuffled_ids,
    random_text,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MIT = NOTICE_TEMPLATES[0].text


def locate_matches(text):
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return len(words), matches


def test_finds_all_phrase_occurrences(spark, as_if_large):
    rng = random.Random(1)
    parts = [*PHRASES, *" ".join(PHRASES).split()]
    parts += ["CC BY-NC", "Apache\nLicense, Version 2.0", "ncé"]
    texts = [rng.choice(" -_\n").join(rng.choices(parts, k=n)) for n in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "nc",
        "license",
        "under the MİT license",
        "cc by nc " * 30_000,
    ]
    rows = assign_shuffled_ids(texts)
    actual = scan_licenses(make_documents_df(spark, rows), BASE_TEMPLATES).collect()
    assert {
        r.doc_id: (r.n_words, [(m.start, m.label) for m in r.matches]) for r in actual
    } == {doc_id: locate_matches(text) for doc_id, text in rows}


def test_notice_match_requires_key_phrases_and_aligned_rare_words(spark):
    filler = random_text(random.Random(2), 40)
    texts = [
        f"one two {MIT}",
        MIT.replace("any person", "any natural or legal person").replace(
            "charge", "cost"
        ),
        MIT.replace("without restriction", "with some restriction"),
        MIT.replace("to deal", f"{filler} to deal"),
        "Permission is hereby granted " + "x " * 23 + "without restriction",
        "GNU Lesser General Public License. All rights reserved.",
    ]
    matches = dict(
        scan_licenses(make_documents_df(spark, enumerate(texts)))
        .drop("n_words")
        .collect()
    )
    assert [(m.label, m.start, m.score) for m in matches[0]] == [("mit", 2, 1.0)]
    assert [m.label for m in matches[1]] == ["mit"] and 0.7 <= matches[1][0].score < 1
    assert matches[2] == matches[3] == matches[4] == []
    assert [m.label for m in matches[5]] == ["lgpl", "all-rights-reserved"]


def test_deduplicates_rows_and_allows_null_or_shared_ids(spark):
    rows = [(1, "cc by nc"), (1, "cc by nc"), (1, "other"), (None, "a cc by nc")]
    actual = scan_licenses(make_documents_df(spark, rows)).collect()
    assert sorted((r.n_words, r.doc_id, len(r.matches)) for r in actual) == [
        (1, 1, 0),
        (3, 1, 1),
        (4, None, 1),
    ]


def test_duplicate_rows_produce_no_extra_hits(spark, as_if_large, monkeypatch):
    original_intersect = licenses._intersect
    hit_counts = []

    def spy_intersect(hits_df, *args):
        hit_counts.append(hits_df.count())
        return original_intersect(hits_df, *args)

    monkeypatch.setattr(licenses, "_intersect", spy_intersect)
    rows = [(1, "cc by nc or cc by nc")] * 900
    [actual] = scan_licenses(make_documents_df(spark, rows), BASE_TEMPLATES).collect()
    assert ([match.start for match in actual.matches], hit_counts) == ([0, 4], [2])


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            make_documents_df(spark, []),
            [LicenseTemplate("x", ("absent",), "some text")],
        )


def test_scans_input_files_once(spark, tmp_path, monkeypatch):
    original_stage, staged_dfs = licenses.stage, []
    monkeypatch.setattr(
        licenses, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    make_documents_df(spark, [(1, "so CC BY-NC"), (2, "by the way")]).write.parquet(
        f"{tmp_path}/texts"
    )
    docs_df = spark.read.parquet(f"{tmp_path}/texts")
    result_df = scan_licenses(docs_df)
    input_files = set(docs_df.inputFiles())
    assert (
        sum(input_files <= set(df.inputFiles()) for df in (*staged_dfs, result_df)) == 1
    )
    assert {r.doc_id: [m.start for m in r.matches] for r in result_df.collect()} == {
        1: [1],
        2: [],
    }


def test_splits_words_on_non_alphanumeric_ascii(spark):
    rows = [(code, chr(code).join(["x", "cc", "by", "nc"])) for code in range(0x180)]
    actual = scan_licenses(make_documents_df(spark, rows)).collect()
    delimiters = {
        *range(0x30),
        *range(0x3A, 0x41),
        *range(0x5B, 0x61),
        *range(0x7B, 0x80),
    }
    assert {r.doc_id: (r.n_words, [m.start for m in r.matches]) for r in actual} == {
        code: (4, [1]) if code in delimiters else (1, []) for code, _ in rows
    }


def test_preserves_unknown_word_positions_and_empty_documents(spark):
    texts = [None, "", " \n", "x y cc by nc z", "cc x by nc", "cc by x", "x cc", "x y"]
    rows = [*enumerate(texts), *enumerate(texts), (None, None)]
    actual = scan_licenses(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    assert [r.n_words for r in actual] == [0, 0, 0, 0, 6, 4, 3, 2, 2]
    assert [(r.doc_id, m.start) for r in actual for m in r.matches] == [(3, 2)]


def test_supports_templates_with_no_key_phrases_or_non_ascii_text(spark):
    # Both notices are synthetic test data.
    templates = [
        LicenseTemplate("free", (), "do what you like"),
        LicenseTemplate("libre", ("Œuvre libre",)),
    ]
    texts = ["so do what you like", "une Œuvre LIBRE", "une œuvre libre"]
    actual = scan_licenses(
        make_documents_df(spark, enumerate(texts)), templates
    ).collect()
    assert sorted((r.doc_id, m.label, m.start) for r in actual for m in r.matches) == [
        (0, "free", 1),
        (1, "libre", 1),
    ]
