import random

import numpy as np
import pytest
from pyspark.sql.functions import col, unhex

from linernotes.llm import hamming_search
from linernotes.llm.hamming_search import find_nearest_neighbors, binary_quantize
from tests.llm.corpus import table


def make_codes_df(spark, rows):
    hex_rows = [
        (code_id, None if code is None else code.hex()) for code_id, code in rows
    ]
    return table(spark, hex_rows, "id long, code string").withColumn(
        "code", unhex("code")
    )


def brute_force_knn(rows, queries, k):
    for query_id, query in set(queries):
        ranked = sorted(
            (
                (int.from_bytes(query) ^ int.from_bytes(code)).bit_count(),
                code_id is None,
                code_id,
            )
            for code_id, code in set(rows)
            if query and code and len(code) == len(query)
        )
        for rank, (distance, _, code_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, code_id, distance


@pytest.mark.parametrize("k, shard_bytes", [(1, 1 << 20), (10, 2000)])
def test_nearest_neighbors_match_brute_force(spark, as_if_large, k, shard_bytes):
    rng = random.Random(k)
    codes = [
        rng.randbytes(width) for width in [8] * 700 + [1] * 200 + [13] * 100 + [3] * 2
    ]
    codes += [codes[0]] * 500 + [None, b""] * 10
    rng.shuffle(codes)
    rows = [
        *enumerate(codes),
        (0, codes[0]),
        (None, b"\x01\x02\x03"),
        (-20, b"\x01\x02\x03"),
    ]
    queries = [row for row in rows if row[0] is not None and row[0] % 20 == 0]
    queries += [(-1, b"no such width here"), (-2, bytes(8))]
    actual = find_nearest_neighbors(
        make_codes_df(spark, rows), make_codes_df(spark, queries), k, shard_bytes, 40
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force_knn(rows, queries, k))


def test_search_terminates_early_once_top_k_is_final(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 256, (50_000, 8), np.uint8)
    candidates = []
    original_lookup = hamming_search._SegmentIndex.lookup

    def spy_lookup(*args):
        for query_indices, row_indices in original_lookup(*args):
            candidates.extend(row_indices)
            yield query_indices, row_indices

    monkeypatch.setattr(hamming_search._SegmentIndex, "lookup", spy_lookup)
    query = codes[[7]] ^ np.array([1, 0, 1, 0, 1, 0, 1, 0], np.uint8)
    distances, row_indices = hamming_search._search_top_k(codes, query, 1)
    assert (distances.item(), row_indices.item()) == (4, 7)
    assert len(candidates) < 100


def test_binary_quantize_packs_sign_bits(spark):
    vectors_df = spark.sql(
        "SELECT explode(array(array(1F, -1F, 0F, NULL, float('NaN'), 2F, 2F, 2F, 0.1F), "
        "array(), NULL)) AS vector"
    )
    assert [
        row[0] for row in vectors_df.select(binary_quantize(col("vector"))).collect()
    ] == [
        bytes([0b10000111, 0b10000000]),
        None,
        None,
    ]
