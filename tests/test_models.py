"""Test models for holdout accuracy, data leakage and reproducibility."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from linernotes.models.catalog_match import score_pairs, train_match_model
from linernotes.models.embeddings import find_similar_entities
from linernotes.models.ratings import RATING_HOLDOUT_START, TOP_HOLDOUT_START
from linernotes.models.recommendations import HISTORY_END
from linernotes.queries import QUERIES
from linernotes.sources.tables import read_table
from tests.support import (
    with_line_numbers,
    make_review_records,
    collect_dicts,
    read_table_rows,
    query_sql_term,
    collect_sorted_values,
    write_tables,
)


def load_dated_reviews(data_dir):
    return [
        review for review in query_sql_term(data_dir, "rated_reviews") if review["day"]
    ]


def compute_roc_auc(positive_scores, negative_scores):
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


def copy_with_inverted_ratings(data_dir, since, output_dir):
    """Copy the entity records, inverting the ratings of reviews dated on or after `since`."""
    review_uris = {
        review["review_uri"]
        for review in load_dated_reviews(data_dir)
        if review["day"] >= since
    }
    records = read_table_rows(data_dir, "entity_records")
    for row in records:
        if (
            row["rating_value"] is not None
            and row["uri"].partition("#")[0] in review_uris
        ):
            row["rating_value"] = 1000 - row["rating_value"]
    return write_tables(output_dir, entity_records=records)


def test_rating_prediction_beats_mean_baseline(spark, medium_data):
    reviews = [
        review
        for review in load_dated_reviews(medium_data)
        if 0 <= review["rating"] <= 1000
    ]
    train_mean = fmean(
        review["rating"] for review in reviews if review["day"] < RATING_HOLDOUT_START
    )
    predictions_df = QUERIES["rating_prediction"](spark, medium_data)
    actual, predicted = np.array(
        collect_sorted_values(predictions_df, "rating", "predicted_rating")
    ).T
    assert np.linalg.norm(actual - predicted) <= 0.92 * np.linalg.norm(
        actual - train_mean
    )


def test_top_review_classifier_auc_and_calibration(spark, medium_data):
    probabilities_df = QUERIES["top_review_classifier"](spark, medium_data)
    is_top, probability = np.array(
        collect_sorted_values(probabilities_df, "is_top", "probability")
    ).T
    assert compute_roc_auc(probability[is_top == 1], probability[is_top == 0]) >= 0.68
    assert abs(probability.mean() - is_top.mean()) <= 0.05


@pytest.mark.parametrize(
    "name, column, since",
    [
        ("rating_prediction", "predicted_rating", RATING_HOLDOUT_START),
        ("top_review_classifier", "probability", TOP_HOLDOUT_START),
    ],
)
def test_holdout_ratings_do_not_leak_into_predictions(
    spark, small_data, tmp_path, name, column, since
):
    def get_predictions(data_dir):
        return dict(
            collect_sorted_values(QUERIES[name](spark, data_dir), "review_uri", column)
        )

    after_inversion = get_predictions(
        copy_with_inverted_ratings(small_data, since, tmp_path)
    )
    assert after_inversion and after_inversion == pytest.approx(
        get_predictions(small_data), abs=1e-6
    )


def test_predictions_cover_edge_case_reviews(spark, awkward_data):
    reviews = load_dated_reviews(awkward_data)
    ratings_df = QUERIES["rating_prediction"](spark, awkward_data)
    assert collect_sorted_values(ratings_df, "review_uri", "rating") == sorted(
        (review["review_uri"], review["rating"])
        for review in reviews
        if review["day"] >= RATING_HOLDOUT_START and 0 <= review["rating"] <= 1000
    )
    assert all(
        0 <= value <= 1000
        for value in collect_sorted_values(ratings_df, "predicted_rating")
    )

    probabilities_df = QUERIES["top_review_classifier"](spark, awkward_data)
    assert collect_sorted_values(probabilities_df, "review_uri", "is_top") == sorted(
        (review["review_uri"], review["rating"] >= 650)
        for review in reviews
        if review["day"] >= TOP_HOLDOUT_START
    )
    assert all(
        0 <= value <= 1
        for value in collect_sorted_values(probabilities_df, "probability")
    )


def test_prediction_defaults_to_scale_midpoint_without_training_data(spark, tmp_path):
    records = with_line_numbers(make_review_records("new", date="2017-09-01T00:00:00Z"))
    data_dir = write_tables(tmp_path, entity_records=records)
    predictions_df = QUERIES["rating_prediction"](spark, data_dir)
    assert collect_sorted_values(predictions_df, "predicted_rating") == [
        pytest.approx(500)
    ]


def test_match_model_is_accurate_without_label_leakage(spark, medium_data, tmp_path):
    scored_df = QUERIES["catalog_match_model"](spark, medium_data)
    labelled_rows = collect_sorted_values(scored_df.dropna(), "is_match", "predicted")
    assert fmean(label == predicted for label, predicted in labelled_rows) >= 0.9

    pairs = read_table_rows(medium_data, "match_labels")
    relabelled_pairs = [
        pair | {"is_match": True} if pair["pair_id"] % 5 == 0 else pair
        for pair in pairs
    ]
    rescored_df = QUERIES["catalog_match_model"](
        spark, write_tables(tmp_path, match_labels=relabelled_pairs)
    )
    assert dict(
        collect_sorted_values(rescored_df, "pair_id", "probability")
    ) == pytest.approx(
        dict(collect_sorted_values(scored_df, "pair_id", "probability")), abs=1e-6
    )


def test_match_model_distinguishes_editions_from_sequels(spark, medium_data, tmp_path):
    train_match_model(
        read_table(spark, medium_data, "match_labels"), f"{tmp_path}/model"
    )
    expected = {
        "ODILE MARSH - Blue  Hours": True,
        "Odile Marsh - Blue Hours (Remastered)": True,
        "Odille Marsh - Blue Hours": True,
        "Odile Marsh - Blue Hours Vol. 2": False,
        "Odile Marsh Tribute Band - Blue Hours": False,
        "Odile Marsh - Seven Winters": False,
        None: False,
    }
    name_pairs = [("Odile Marsh - Blue Hours", name) for name in expected]
    pairs_df = spark.createDataFrame(
        name_pairs, "listed_name string, catalog_name string"
    )
    scored_rows = collect_dicts(score_pairs(pairs_df, f"{tmp_path}/model"))
    assert {row["catalog_name"]: row["predicted"] for row in scored_rows} == expected


def test_match_scores_cover_edge_case_pairs(spark, awkward_data):
    pairs = read_table_rows(awkward_data, "match_labels")
    unseen_pairs = [
        pair for pair in pairs if pair["is_match"] is None or pair["pair_id"] % 5 == 0
    ]
    scored_df = QUERIES["catalog_match_model"](spark, awkward_data)
    scores = collect_sorted_values(scored_df, "pair_id", "probability")
    for pair, (pair_id, probability) in zip(unseen_pairs, scores, strict=True):
        assert pair_id == pair["pair_id"]
        assert 0 <= probability <= (pair["catalog_name"] is not None)


@pytest.mark.parametrize("data, least_lift", [("medium_data", 4), ("awkward_data", 0)])
def test_recommendations_exclude_seen_artists_and_beat_popularity_baseline(
    spark, request, data, least_lift
):
    data_dir = request.getfixturevalue(data)
    history = defaultdict(set)
    holdout = defaultdict(set)
    for review in load_dated_reviews(data_dir):
        for author in review["authors"] if review["artists"] else []:
            (history if review["day"] < HISTORY_END else holdout)[author].update(
                review["artists"]
            )
    popularity = Counter(artist for artists in history.values() for artist in artists)
    popularity_ranking = sorted(
        popularity, key=lambda artist: (-popularity[artist], artist)
    )

    rows = collect_dicts(
        QUERIES["author_artist_recommendations"](spark, data_dir).orderBy("rec_no")
    )
    assert {row["author_uri"] for row in rows} <= history.keys()
    hits = baseline_hits = 0
    for author, seen_artists in history.items():
        candidates = [
            artist for artist in popularity_ranking if artist not in seen_artists
        ]
        recs = [row for row in rows if row["author_uri"] == author]
        artists, scores = {rec["artist_uri"] for rec in recs}, [
            rec["score"] for rec in recs
        ]
        assert len(artists) == min(10, len(candidates)) and artists <= set(candidates)
        assert [rec["rec_no"] for rec in recs] == list(range(1, len(artists) + 1))
        assert scores == sorted(scores, reverse=True)
        hits += len(artists & holdout[author])
        baseline_hits += len(holdout[author].intersection(candidates[:10]))
    assert hits >= least_lift * baseline_hits


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_segments_have_low_within_cluster_variance_and_are_deterministic(
    spark, settings, request, data
):
    data_dir = request.getfixturevalue(data)
    ratings = defaultdict(list)
    for review in query_sql_term(data_dir, "artist_reviews"):
        ratings[review["artist_uri"]].append(review["rating"])
    expected_features = [
        (a, len(r), fmean(r), max(r) - min(r)) for a, r in ratings.items() if len(r) > 1
    ]

    columns = ("artist_uri", "n_reviews", "mean_rating", "rating_range", "segment")
    rows = collect_sorted_values(QUERIES["artist_segments"](spark, data_dir), *columns)
    assert [row[:4] for row in rows] == sorted(expected_features)
    points = np.array([(np.log(row[1]), row[2], row[3]) for row in rows])
    points, segments = points / points.std(axis=0), np.array([row[4] for row in rows])
    assert set(segments) == set(range(5))
    within_cluster_variance = sum(
        points[segments == k].var(axis=0).sum() * np.mean(segments == k)
        for k in range(5)
    )
    assert within_cluster_variance <= 0.4 * points.var(axis=0).sum()

    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert (
        collect_sorted_values(QUERIES["artist_segments"](spark, data_dir), *columns)
        == rows
    )


def test_artists_with_identical_features_share_a_segment(spark, tmp_path):
    records = with_line_numbers(
        make_review_records("a", artists="xyz")
        + make_review_records("b", artists="xyz")
    )
    segments_df = QUERIES["artist_segments"](
        spark, write_tables(tmp_path, entity_records=records)
    )
    assert collect_sorted_values(segments_df, "segment") == [0, 0, 0]


def test_embeddings_predict_holdout_credits(spark, medium_data, tmp_path):
    triples = read_table_rows(medium_data, "graph_triples")
    rng = random.Random(2)
    credits = sorted({(t["s"], t["o"]) for t in triples if t["p"] == "schema:byArtist"})
    n_albums = Counter(artist for _, artist in credits)
    holdout_album_by_artist = {
        artist: album for album, artist in credits if 1 < n_albums[artist] < 20
    }
    train_triples = [
        t for t in triples if holdout_album_by_artist.get(t["o"]) != t["s"]
    ]

    embeddings_df = QUERIES["entity_embeddings"](
        spark, write_tables(tmp_path, graph_triples=train_triples)
    )
    vectors = {
        row["uri"]: np.array(row["embedding"]) for row in collect_dicts(embeddings_df)
    }
    holdout_links = [
        (artist, album)
        for artist, album in holdout_album_by_artist.items()
        if album in vectors
    ]
    positive_scores = [
        vectors[artist] @ vectors[album] for artist, album in holdout_links
    ]
    negative_scores = [
        vectors[artist] @ vectors[rng.choice(holdout_links)[1]]
        for artist, _ in holdout_links * 5
    ]
    assert len(holdout_links) >= 30
    assert compute_roc_auc(positive_scores, negative_scores) >= 0.8


def test_edge_case_entities_have_unit_norm_embeddings(spark, awkward_data):
    triples = [
        t
        for t in read_table_rows(awkward_data, "graph_triples")
        if t["o_kind"] == "iri"
    ]
    classes = {
        "schema:MusicAlbum",
        "schema:MusicGroup",
        "schema:Organization",
        "schema:Person",
    }
    typed_uris = {t["s"] for t in triples if t["p"] == "rdf:type" and t["o"] in classes}
    credited_uris = {t["o"] for t in triples if t["p"] == "schema:byArtist"}

    embeddings_df = QUERIES["entity_embeddings"](spark, awkward_data)
    rows = collect_dicts(embeddings_df)
    vectors = {row["uri"]: np.array(row["embedding"]) for row in rows}
    assert len(vectors) == len(rows) and vectors.keys() >= typed_uris | credited_uris
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)

    query_uri, *candidate_uris = [
        row["uri"] for row in rows if row["kind"] == "MusicAlbum"
    ]
    nearest = collect_dicts(
        find_similar_entities(embeddings_df, query_uri, "MusicAlbum", limit=3)
    )
    candidate_uris.sort(key=lambda uri: -vectors[uri] @ vectors[query_uri])
    assert [row["uri"] for row in nearest] == candidate_uris[:3]
