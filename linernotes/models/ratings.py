"""Predict review ratings from the rating history of the associated entities.

Artists, labels, albums and authors are target-encoded: an entity's *effect* is the mean deviation
of its past ratings from the global mean, shrunk towards zero for small samples. A review's features
are the mean effect of each of these four facets, and a regression learns one coefficient per facet.
Training uses leave-one-out encoding, excluding a review's own rating to avoid target leakage.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from linernotes.model import BEST_RATING, TOP_RATING, WORST_RATING
from linernotes.models.training import add_prior_examples
from linernotes.operators import entities
from linernotes.operators.joins import skew_join
from linernotes.sources.filesystem import publish_atomically, require_absent
from linernotes.sources.scratch import scratch_path, stage

RATING_HOLDOUT_START = date(2017, 7, 1)
TOP_HOLDOUT_START = date(2017, 1, 1)

_RELEASE_FACETS = ("artists", "labels", "albums")
_REVIEW_FACETS = (*_RELEASE_FACETS, "authors")

# Smoothing pseudo-count: each effect assumes this many extra reviews at the global mean.
_SHRINKAGE = 4


def _clip_rating(rating: Column | str) -> Column:
    return greatest(least(rating, lit(float(BEST_RATING))), lit(float(WORST_RATING)))


def _is_top_rated() -> Column:
    return col("rating") >= TOP_RATING


def _explode_facets(
    reviews: DataFrame, facets: Sequence[str], *columns: str
) -> DataFrame:
    """Return one row per review, `facet` and `uri`. An empty facet keeps a row with a null URI."""
    structs = (
        struct(lit(facet).alias("facet"), col(facet).alias("uris")) for facet in facets
    )
    return (
        reviews.withColumn("albums", array("album_uri"))
        .select(*columns, inline(array(*structs)))
        .select(*columns, "facet", explode_outer("uris").alias("uri"))
    )


def _mean_effects(facets: Sequence[str], effect: Column) -> Column:
    means = (zeroifnull(avg(when(col("facet") == facet, effect))) for facet in facets)
    return array_to_vector(array(*means)).alias("features")


def _train(
    reviews: DataFrame,
    location: str,
    facets: Sequence[str],
    estimator: Predictor,
    label: Column,
    prior_labels: Sequence[float],
) -> None:
    require_absent(reviews.sparkSession, location)
    residual = (
        _clip_rating("rating") - reviews.select(avg(_clip_rating("rating"))).scalar()
    )
    labelled_reviews = reviews.withColumns(
        {"label": label.cast("double"), "excess": residual}
    )
    review_facets = _explode_facets(
        labelled_reviews, facets, "review_uri", "label", "excess"
    )
    entity_stats = stage(
        review_facets.filter(col("uri").isNotNull())
        .groupBy("facet", "uri")
        .agg(F.sum("excess").alias("total"), (count("*") + _SHRINKAGE).alias("n"))
    )
    leave_one_out_effect = (col("total") - col("excess")) / (col("n") - 1)
    examples = stage(
        skew_join(review_facets, entity_stats, ["facet", "uri"], "left")
        .groupBy("review_uri", "label")
        .agg(_mean_effects(facets, leave_one_out_effect))
    )
    zero_vector = array_to_vector(lit([0.0] * len(facets)))
    model = estimator.fit(
        add_prior_examples(examples, prior_labels, features=zero_vector)
    )

    def save_model(output_dir: str) -> None:
        effects = entity_stats.select("facet", "uri", expr("total / n").alias("effect"))
        effects.write.parquet(f"{output_dir}/effects")
        model.save(f"{output_dir}/regression")

    publish_atomically(reviews.sparkSession, location, save_model)


def _build_features(
    reviews: DataFrame, location: str, facets: Sequence[str]
) -> DataFrame:
    effects = reviews.sparkSession.read.parquet(f"{location}/effects")
    return (
        skew_join(
            _explode_facets(reviews, facets, "review_uri"),
            effects,
            ["facet", "uri"],
            "left",
        )
        .groupBy("review_uri")
        .agg(_mean_effects(facets, zeroifnull("effect")))
    )


def train_rating_model(reviews: DataFrame, location: str) -> None:
    """Train a rating model on `get_rated_album_reviews` output and save it to a new directory."""
    estimator = LinearRegression(regParam=0.1, solver="normal", weightCol="weight")
    rating_bounds = (float(WORST_RATING), float(BEST_RATING))
    _train(
        reviews,
        location,
        _REVIEW_FACETS,
        estimator,
        _clip_rating("rating"),
        rating_bounds,
    )


def predict_ratings(reviews: DataFrame, location: str) -> DataFrame:
    """Return `predicted_rating` per `review_uri` from a saved model. Input ratings are not read."""
    model = LinearRegressionModel.load(f"{location}/regression")
    predictions = model.transform(_build_features(reviews, location, _REVIEW_FACETS))
    return predictions.select(
        "review_uri", _clip_rating("prediction").alias("predicted_rating")
    )


def train_top_model(reviews: DataFrame, location: str) -> None:
    """Train a playlist threshold classifier without author features; save it to a new directory."""
    estimator = LogisticRegression(regParam=0.001, weightCol="weight")
    _train(reviews, location, _RELEASE_FACETS, estimator, _is_top_rated(), (0.0, 1.0))


def predict_top_chances(reviews: DataFrame, location: str) -> DataFrame:
    """Predict each `review_uri`'s `probability` of reaching the threshold, using a saved model."""
    model = LogisticRegressionModel.load(f"{location}/regression")
    predictions = model.transform(_build_features(reviews, location, _RELEASE_FACETS))
    return predictions.select(
        "review_uri", vector_to_array("probability")[1].alias("probability")
    )


def _read_dated_reviews(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    snapshot = entities.read_snapshot(
        spark, data_dir, [*entities.ARTIST_JOIN_FIELDS, *fields]
    )
    reviews = entities.get_rated_album_reviews(snapshot).filter(col("day").isNotNull())
    model_columns = ("review_uri", "rating", "day", "album_uri", *_REVIEW_FACETS)
    return stage(
        reviews.select(
            [column for column in reviews.columns if column in model_columns]
        )
    )


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier reviews and return actual and predicted ratings for the holdout period."""
    dated_reviews = _read_dated_reviews(spark, data_dir, "record_label", "author")
    reviews = dated_reviews.filter(col("rating").between(WORST_RATING, BEST_RATING))
    is_holdout = col("day") >= RATING_HOLDOUT_START
    location = scratch_path(spark, "rating-model")
    train_rating_model(reviews.filter(~is_holdout), location)
    holdout = reviews.filter(is_holdout)
    actuals = holdout.select("review_uri", "rating")
    return actuals.join(predict_ratings(holdout, location), "review_uri")


def top_review_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout release's probability of making the playlist, ignoring the reviewer."""
    reviews = _read_dated_reviews(spark, data_dir, "record_label")
    is_holdout = col("day") >= TOP_HOLDOUT_START
    location = scratch_path(spark, "top-model")
    train_top_model(reviews.filter(~is_holdout), location)
    holdout = reviews.filter(is_holdout)
    actuals = holdout.select("review_uri", _is_top_rated().alias("is_top"))
    return actuals.join(predict_top_chances(holdout, location), "review_uri")
