import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from linernotes.llm.simhash import (
    WORD_PATTERN,
    find_similar_fingerprint_pairs,
    near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    assign_shuffled_ids,
    random_text,
    table,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    )


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(0, 32), (1, 2), (2, 2), (2, 999), (3, 16)]
)
def test_similar_pairs_match_brute_force(spark, as_if_large, max_distance, max_bucket):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = [
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        )
        for centre in centres
        for bits in (range(64), range(3, 64, 5))
        for _ in range(60)
    ]
    fingerprints_df = table(spark, zip(fingerprints), "fingerprint long")
    assert sorted(
        map(
            tuple,
            find_similar_fingerprint_pairs(
                fingerprints_df, max_distance, max_bucket
            ).collect(),
        )
    ) == [
        pair
        for pair in combinations(sorted(set(fingerprints)), 2)
        if hamming_distance(*pair) <= max_distance
    ]


def test_connected_components_include_transitive_near_duplicates(spark, as_if_large):
    rng = random.Random(3)
    words, texts = random_text(rng, 1500).split(), []
    for _ in range(40):
        words[rng.randrange(len(words))] = random_text(rng, 1)
        texts.append(" ".join(words))
    texts += [
        *EDGE_CASE_TEXTS,
        "One  TWO",
        "one two",
        "a b c d",
        random_text(rng, 40_000),
        *["copy"] * 30,
    ]
    rows = assign_shuffled_ids(texts)
    rows += [rows[0], (None, "copy")]

    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    labels = {doc_id: 10**9 if doc_id is None else doc_id for doc_id in fingerprints}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    for _ in fingerprints:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[label]) > 2
        for doc_id, label in labels.items()
    )
    assert Counter(
        row[:4] for row in near_duplicates(make_documents_df(spark, rows)).collect()
    ) == Counter(
        (doc_id, fingerprints[doc_id], labels[doc_id], doc_id == labels[doc_id])
        for doc_id, _ in rows
    )
