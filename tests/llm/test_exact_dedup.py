import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from linernotes.llm.exact_dedup import HashIndex, exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_shuffled_ids,
    random_text,
)


def brute_force_dedup(rows):
    ids_by_text = defaultdict(set)
    for doc_id, text in rows:
        ids_by_text[text or ""].add(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max(ids - {None}, default=None)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("key_bits", [60, 5])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    spark, as_if_large, tmp_path, key_bits
):
    rng = random.Random(1)
    long_text = random_text(rng, 200_000)
    texts = rng.choices([random_text(rng, 5) for _ in range(40)], k=100) + ["hot"] * 60
    rows = assign_shuffled_ids(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            "\xe9",
            "e\u0301",
            "Hot",
            "hot ",
            long_text,
            long_text,
            long_text + ".",
        ]
    )
    rows += [rows[0], (rows[0][0], "same id"), (None, "hot"), (None, "no id")]
    index = HashIndex(spark, str(tmp_path), bucket_bytes=1000, key_bits=key_bits)
    actual = exact_duplicates(make_documents_df(spark, rows), index).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_dedup(rows))
    assert index.entries.read().filter("link > 0").isEmpty() == (key_bits == 60)


def test_index_growth_preserves_entries_and_splits_only_overflowing_buckets(
    spark, tmp_path
):
    def add_documents(doc_ids):
        index = HashIndex(spark, str(tmp_path), bucket_bytes=8, key_bits=12)
        indexed_rows = index.add(
            make_documents_df(spark, [(n, str(n)) for n in doc_ids])
        ).collect()
        return index, {row.doc_id: (row.key, row.link) for row in indexed_rows}

    _, before = add_documents(range(60))
    index, after = add_documents(range(30, 200))
    assert all(after[doc_id] == before[doc_id] for doc_id in range(30, 60))
    entries = {(row.key, row.link): row.text for row in index.entries.read().collect()}
    assert entries == {
        entry_key: str(doc_id) for doc_id, entry_key in (before | after).items()
    }
    assert index.entries.read().count() == 200 and any(
        chain_pos for _, chain_pos in entries
    )

    local_depths = dict(index.directory.read().collect())
    global_depth = max(local_depths.values())
    assert (
        sorted(local_depths) == list(range(2**global_depth))
        and min(local_depths.values()) < global_depth
    )

    def count_keys(slot, bits):
        return len(
            {
                key
                for key, _ in entries
                if key >> 12 - bits == slot >> global_depth - bits
            }
        )

    assert all(
        count_keys(slot, bits) <= 8 < count_keys(slot, bits - 1)
        for slot, bits in local_depths.items()
    )
