"""Test similarity joins and free-text search against brute-force all-pairs comparison."""

import json
import math
import random
import re
import unicodedata
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from linernotes.functions.fingerprints import fingerprint, overlap_upper_bound
from linernotes.operators import similarity
from linernotes.operators.similarity import (
    BOTH,
    LEFT,
    RIGHT,
    SimilarityJoin,
    find_similar_texts,
)
from linernotes.plans import matching
from tests.support import collect_sorted_values


def generate_edge_case_sets():
    """Generate random sets with a hot token, near and exact duplicates, and extreme sizes."""
    rng = random.Random(3)
    sets = [set(rng.sample(range(60), rng.randint(1, 12))) for _ in range(300)]
    sets += (
        [tokens | {-1} for tokens in sets[:150]]
        + [{1}, {1}, {1, 2}, {1, 2}]
        + [sets[0]] * 12
    )
    sets += [set(range(size)) for size in (7, 10, 14, 20, 28, 30, 31, 40, 58)]
    return dict(enumerate(sets))


@pytest.mark.parametrize(
    "threshold, min_shared, two_sided, tuning",
    [
        (0.7, 1, False, {}),
        (0.7, 1, True, {"pairs_per_row": 1}),
        (0.5, 1, False, {"pairs_per_row": 1}),
        (0.5, 4, False, {"pairs_per_row": 1, "max_listed": 30}),
        (0.7, 1, True, {"max_listed": 9}),
        (1.0, 1, False, {}),
    ],
)
def test_similarity_join(spark, threshold, min_shared, two_sided, tuning):
    sets = generate_edge_case_sets()
    side = {
        key: (LEFT, RIGHT, RIGHT)[key * key // 7 % 3] if two_sided else BOTH
        for key in sets
    }
    expected = [
        (a, b, n_shared, n_shared / len(sets[a] | sets[b]))
        for a, b in permutations(sets, 2)
        if (side[a] < side[b] if two_sided else a < b)
        and (n_shared := len(sets[a] & sets[b])) >= min_shared
        and n_shared / len(sets[a] | sets[b]) >= threshold
    ]
    token_rows = [
        (key, side[key], token) for key, tokens in sets.items() for token in tokens
    ]
    join = SimilarityJoin(threshold, min_shared, **tuning)
    pairs_df = join.pairs(
        spark.createDataFrame(token_rows, "id long, side int, token long")
    )
    assert expected
    assert (
        collect_sorted_values(pairs_df, "left_id", "right_id", "n_shared", "similarity")
        == expected
    )


def test_fingerprints_never_underestimate_overlap_and_prune_most_pairs(spark):
    sets = dict(list(generate_edge_case_sets().items())[-60:])
    token_rows = [(key, token) for key, tokens in sets.items() for token in tokens]
    tokens_df = spark.createDataFrame(token_rows, ["id", "token"])
    fingerprints = (
        tokens_df.groupBy("id").agg(F.count("*"), fingerprint("token")).collect()
    )
    columns = ["a", "a_size", "a_print", "b", "b_size", "b_print"]
    pairs_df = spark.createDataFrame(
        [(*a, *b) for a, b in permutations(fingerprints, 2)], columns
    )
    bound_col = overlap_upper_bound("a_size", "a_print", "b_size", "b_print")
    bounds = collect_sorted_values(
        pairs_df.withColumn("bound", bound_col), "a", "b", "bound"
    )

    assert all(bound >= len(sets[a] & sets[b]) for a, b, bound in bounds)
    is_candidate = [
        bound >= 0.7 * max(len(sets[a]), len(sets[b])) for a, b, bound in bounds
    ]
    assert sum(is_candidate) < len(bounds) / 10


def generate_synthetic_names(count):
    """Generate distinct names from a fixed syllable set; about a third are near-duplicates."""
    rng, names = random.Random(count), set()
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    while len(names) < count:
        words = ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(4)]
        names.add(name := "{} {} - the {} {}".format(*words))
        if rng.random() < 0.5:
            pos = rng.randrange(len(name))
            names.add(
                f"{name[:pos]}{rng.choice(syllables)}{name[pos + rng.randint(1, 4) :]}"
            )
    return sorted(names)


def create_names_df(spark, names):
    return spark.createDataFrame([(name, BOTH) for name in names], ["text", "side"])


def test_find_similar_texts_matches_brute_force(spark):
    names = generate_synthetic_names(900)
    trigrams = {name: {name[i : i + 3] for i in range(len(name) - 2)} for name in names}
    actual = find_similar_texts(
        create_names_df(spark, [*names, "", "ab"]), 0.7
    ).collect()
    assert sorted((*sorted(row[:2]), row.similarity) for row in actual) == [
        (a, b, jaccard)
        for a, b in combinations(names, 2)
        if (jaccard := len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        >= 0.7
    ]


def test_candidate_pair_count_scales_near_linearly_with_text_count(spark, monkeypatch):
    original_join = similarity.tiled_join
    candidate_counts = []

    def spy_tiled_join(*args):
        candidate_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(similarity, "tiled_join", spy_tiled_join)
    for count in (2000, 8000):
        find_similar_texts(create_names_df(spark, generate_synthetic_names(count)), 0.7)
    assert candidate_counts[1] <= 6 * candidate_counts[0]


def get_unaccented_words(text):
    """Return the set of words in `text` with precomposed and combining accents removed."""

    def strip_accent(char):
        return unicodedata.normalize("NFD", char)[0] if ord(char) < 0x250 else char

    chars = (strip_accent(char) for char in text if not 0x300 <= ord(char) < 0x370)
    return set(re.findall(r"[^\W_]+", "".join(chars))) or {text}


@pytest.mark.parametrize(
    "two_sided, tuning",
    [(True, {"tile_sets": 4}), (False, {"tile_sets": 9, "split_above": 3})],
)
def test_tiling_and_splitting_preserve_all_pairs(spark, two_sided, tuning):
    test_similarity_join(spark, 0.5, 1, two_sided, {"pairs_per_row": 0, **tuning})


def test_large_sets_are_fully_compared_only_for_likely_matches(spark, monkeypatch):
    original_join = similarity.skew_join
    comparison_counts = []

    def spy_skew_join(left_df, right_df, on, *args):
        if on == "left_id":
            comparison_counts.append(left_df.count())
        return original_join(left_df, right_df, on, *args)

    monkeypatch.setattr(similarity, "skew_join", spy_skew_join)
    rng = random.Random(5)
    sets = [rng.sample(range(1500), 400) for _ in range(60)]
    sets.append(sets[0][:280])
    token_rows = [
        (key, BOTH, token) for key, tokens in enumerate(sets) for token in tokens
    ]
    pairs_df = SimilarityJoin(0.7).pairs(
        spark.createDataFrame(token_rows, ["id", "side", "token"])
    )
    assert pairs_df.collect() == [(0, 60, 280, 0.7)]
    assert comparison_counts == [1]


def test_artist_is_shuffled_only_once_per_rare_trigram(spark, monkeypatch):
    original_by_next_token = similarity._by_next_token
    shuffled_row_counts = []

    def spy_by_next_token(df):
        shuffled_row_counts.append(original_by_next_token(df).count())
        return original_by_next_token(df)

    monkeypatch.setattr(similarity, "_by_next_token", spy_by_next_token)
    names = generate_synthetic_names(1500)
    trigrams = {name: {name[i : i + 3] for i in range(len(name) - 2)} for name in names}
    artists_df = spark.createDataFrame(
        [(n, "MusicGroup", n) for n in names], ["uri", "kind", "name"]
    )
    assert sorted(matching.match_artists_by_name(artists_df).collect()) == [
        (a, b, jaccard)
        for a, b in combinations(names, 2)
        if (jaccard := len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        >= 0.7
    ]
    assert sum(shuffled_row_counts) == sum(
        len(tokens) * 3 // 10 + 1 for tokens in trigrams.values()
    )
