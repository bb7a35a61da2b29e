import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linernotes.llm import repeats
from linernotes.llm.repeats import remove_duplicate_substrings
from linernotes.llm.suffix_arrays import build_plcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_shuffled_ids,
    random_text,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"abaab" * 5])
)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.binary() | REPETITIVE_CHUNKS.map(b"".join))
def test_suffix_and_plcp_arrays_match_brute_force(data):
    symbols = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffixes = [b"", *(data[start:] for start in suffix_array)]
    assert build_plcp_array(symbols, suffix_array)[suffix_array].tolist() == [
        len(commonprefix(suffixes[rank : rank + 2])) for rank in range(len(data))
    ]


def brute_force_repeats(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        d[i : i + length] for _, d in encoded_docs for i in range(len(d) - length + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if substring_counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, len(data), spans, bytes(
            b for b, masked in zip(data, duplicate_mask, strict=True) if not masked
        )


def assert_matches_brute_force(spark, rows, length, **options):
    result = remove_duplicate_substrings(
        make_documents_df(spark, rows), length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    ]
    assert Counter(actual) == Counter(brute_force_repeats(rows, length))


def test_removes_shared_passages_duplicates_and_self_overlaps(spark, as_if_large):
    rng = random.Random(1)
    passage = random_text(rng, 150)
    long_text = random_text(rng, 30_000)
    min_length_text, short_text, split_text = (
        rng.randbytes(200).hex() for _ in range(3)
    )
    texts = [
        f"{random_text(rng, n)}{passage[n:]}{random_text(rng, n)}"
        for n in range(0, 200, 20)
    ]
    texts += [
        f"<{min_length_text}>",
        f"[{min_length_text}]",
        f"<{short_text[1:]}>",
        f"[{short_text[1:]}]",
    ]
    texts += [
        split_text,
        split_text[:200],
        split_text[200:],
        "x" * 400,
        "y" * 401,
        "ab" * 201,
        "Ha! " * 3000,
    ]
    texts += [
        f"é{passage[::-1]}é",
        f"©{passage[::-1]}ü",
        (random_text(rng, 30) * 4)[:640],
    ]
    texts += [
        long_text + long_text[54_000:58_000],
        *EDGE_CASE_TEXTS,
        *[random_text(rng, 100)] * 20,
    ]
    rows = assign_shuffled_ids(texts)
    rows += [
        (None, passage),
        (rows[0][0], random_text(rng, 100)),
        *[(1000, random_text(rng, 100))] * 2,
    ]
    assert_matches_brute_force(spark, rows, 400, shard_bytes=50_000)


@pytest.mark.parametrize("length", [1, 12, 30])
def test_removes_dense_repeats_over_binary_alphabet(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [9, 1], k=rng.randint(0, 90))) for _ in range(40)
    ]
    assert_matches_brute_force(
        spark, assign_shuffled_ids([*texts, "c"]), length, shard_bytes=600
    )


def test_common_passages_and_duplicate_rows_do_not_skew_shards(spark, monkeypatch):
    rng = random.Random(2)
    passage = random_text(rng, 70)
    max_anchor_counts = []
    original_search = repeats._search_shards

    def spy_search(segments_df, *args):
        max_anchor_counts.append(
            segments_df.groupBy("anchor").count().select(F.max("count")).first()[0]
        )
        return original_search(segments_df, *args)

    monkeypatch.setattr(repeats, "_search_shards", spy_search)
    texts = [
        f"{random_text(rng, 20)} {passage} {random_text(rng, 20)}" for _ in range(300)
    ]
    rows = (
        assign_shuffled_ids(texts)
        + [(None, f"{random_text(rng, 20)} {passage} again")] * 150
    )
    assert_matches_brute_force(spark, rows, 400, shard_bytes=64_000)
    assert max_anchor_counts[0] <= 20
