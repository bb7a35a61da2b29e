"""Rating statistics by album, artist, label, author and month.

All statistics use a snapshot of the latest records (see `entities.build_snapshot`), so each review
is counted once with its current rating, regardless of how often it was exported.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_union,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    least,
    lit,
    percentile,
    sequence,
    size,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from linernotes.functions.numbers import floor_div
from linernotes.model import BEST_RATING, RECENT_YEAR, TOP_RATING
from linernotes.operators import entities
from linernotes.operators.joins import skew_join
from linernotes.operators.ordering import (
    max_before,
    previous,
    sum_before,
    top_n_per_group,
    with_preceding_aggregates,
)
from linernotes.sources.scratch import stage

ALL = "all"

# Differences of means below this are floating-point noise.
_EPSILON = 1e-6


def _count_top_ratings() -> Column:
    return count_if(col("rating") >= TOP_RATING).alias("n_top")


def _sum_ratings() -> Column:
    return F.sum(col("rating").cast("double")).alias("total")


def rank_albums_by_year(snapshot: DataFrame, max_rank: int = 50) -> DataFrame:
    """Rank the top albums of each release year. Ties share a rank and are all kept at the cutoff.

    Ranks are computed from each year's highest distinct ratings to avoid sorting its albums.
    """
    albums = stage(
        entities.get_rated_album_reviews(snapshot)
        .dropna(subset=["year", "album_uri"])
        .groupBy(col("year").alias("release_year"), "album_uri", "album_name")
        .agg(F.max("rating").alias("top_rating"), count("*").alias("n_reviews"))
    )
    rating_counts = albums.groupBy("release_year", "top_rating").agg(
        count("*").alias("n_albums")
    )
    top_ratings = top_n_per_group(
        rating_counts, ["release_year"], [desc("top_rating")], max_rank, "level"
    )
    cumulative_count = F.sum("n_albums").over(
        Window.partitionBy("release_year").orderBy("level")
    )
    ranks = top_ratings.withColumn("year_rank", cumulative_count - col("n_albums") + 1)
    top_ranks = ranks.filter(col("year_rank") <= max_rank)
    return skew_join(albums, top_ranks, ["release_year", "top_rating"]).select(
        *albums.columns, col("year_rank").cast("int")
    )


def summarize_artists(snapshot: DataFrame) -> DataFrame:
    """Compute review counts, rating statistics and the review date range for each artist."""
    reviews = entities.artist_reviews(snapshot)
    artist_stats = reviews.groupBy("artist_uri").agg(
        count("*").alias("n_reviews"),
        count_distinct("album_uri").alias("n_albums"),
        _count_top_ratings(),
        avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    enriched_stats = entities.join_linked_records(
        artist_stats, "artist_uri", snapshot, artist_name="name"
    )
    return enriched_stats.select(
        "artist_uri", "artist_name", *artist_stats.drop("artist_uri").columns
    )


def compare_labels(snapshot: DataFrame) -> DataFrame:
    """Aggregate ratings by label and release year, with totals under `all`.

    A cube would count a review once per label in the totals, so `all` is added as an extra label.
    """
    release_year = when(col("year").isNotNull(), col("release_date")).otherwise(
        "unknown"
    )
    label_stats = (
        entities.with_release(entities.rated_reviews(snapshot), snapshot)
        .filter(size("labels") > 0)
        .withColumn("label_uri", explode(array_union("labels", lit([ALL]))))
        .withColumn("release_year", explode(array(release_year, lit(ALL))))
        .groupBy("label_uri", "release_year")
        .agg(
            count("*").alias("n_reviews"),
            _count_top_ratings(),
            avg("rating").alias("mean_rating"),
        )
    )
    label_lookup = snapshot.filter(col("uri") != ALL)
    return entities.join_linked_records(
        label_stats, "label_uri", label_lookup, label_name="name"
    ).select(
        "label_uri", "release_year", "label_name", "n_reviews", "n_top", "mean_rating"
    )


def measure_author_bias(snapshot: DataFrame) -> DataFrame:
    """Compute each author's rating statistics and bias relative to peers on the same artists.

    Peer means are derived by subtracting the author's own totals from the artist's totals, which
    avoids a self-join on reviews.
    """

    def zero_if_negligible(value: Column) -> Column:
        return when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)

    reviews = stage(
        entities.get_rated_album_reviews(snapshot).select(
            "rating", "authors", "artists"
        )
    )
    artist_reviews = reviews.withColumn("artist_uri", explode("artists"))
    artist_totals = artist_reviews.groupBy("artist_uri").agg(
        count("*").alias("n_all"), _sum_ratings().alias("total_all")
    )
    author_artist_totals = (
        artist_reviews.withColumn("author_uri", explode("authors"))
        .groupBy("author_uri", "artist_uri")
        .agg(count("*").alias("n"), _sum_ratings())
    )
    peer_mean = try_divide(col("total_all") - col("total"), col("n_all") - col("n"))
    mean_diff = col("total") / col("n") - peer_mean
    biases = (
        skew_join(author_artist_totals, artist_totals, "artist_uri")
        .groupBy("author_uri")
        .agg(
            count(mean_diff).alias("n_compared"),
            zero_if_negligible(avg(mean_diff)).alias("bias"),
        )
    )
    return (
        reviews.withColumn("author_uri", explode("authors"))
        .groupBy("author_uri")
        .agg(
            count("*").alias("n_reviews"),
            avg("rating").alias("mean_rating"),
            zero_if_negligible(stddev_samp("rating")).alias("stddev_rating"),
        )
        .join(biases, "author_uri", "left")
        .fillna({"n_compared": 0})
    )


def summarize_monthly_ratings(
    snapshot: DataFrame, trailing_months: int = 12
) -> DataFrame:
    """Compute each month's review count, mean, exact median and mean over trailing calendar months.

    All metrics are derived from a monthly histogram of ratings to avoid sorting reviews.
    """
    histogram = stage(
        entities.rated_reviews(snapshot)
        .filter(col("day").isNotNull())
        .groupBy(trunc("day", "month").alias("month_start"), "rating")
        .agg(count("*").alias("n"), _count_top_ratings(), _sum_ratings())
    )
    mean_rating = F.sum("total") / F.sum("n")
    monthly_stats = histogram.groupBy("month_start").agg(
        F.sum("n").alias("n_reviews"),
        F.sum("n_top").alias("n_top"),
        mean_rating.alias("mean_rating"),
        percentile("rating", 0.5, col("n")).alias("median_rating"),
    )
    trailing_means = (
        histogram.withColumn("age", explode(lit(list(range(trailing_months)))))
        .groupBy(add_months("month_start", "age").alias("month_start"))
        .agg(mean_rating.alias("trailing_mean"))
    )
    return monthly_stats.join(trailing_means, "month_start")


def build_artist_rating_history(snapshot: DataFrame) -> DataFrame:
    """Number each artist's reviews by date, comparing each to the previous one and the prior best."""
    reviews = entities.artist_reviews(snapshot).filter(col("day").isNotNull())
    ratings = reviews.select(
        "artist_uri", "review_uri", "day", "rating", lit(1).alias("one")
    )
    history = with_preceding_aggregates(
        ratings,
        ["artist_uri"],
        ["day", "review_uri"],
        n_earlier=sum_before("one"),
        last_day=previous("day"),
        last_rating=previous("rating"),
        best_rating=max_before("rating"),
    )
    return history.select(
        "artist_uri",
        "review_uri",
        (col("n_earlier") + 1).alias("review_no"),
        col("day").alias("review_day"),
        "rating",
        (col("rating") - col("last_rating")).alias("rating_change"),
        datediff("day", "last_day").alias("days_since"),
        coalesce(col("rating") > col("best_rating"), lit(True)).alias("is_career_best"),
    )


def compare_reissues(snapshot: DataFrame) -> DataFrame:
    """Compare the first and latest review of each album with multiple dated reviews."""
    review = struct("day", "review_uri", "rating", sort_array("labels").alias("labels"))
    first_review = F.min(review)
    last_review = F.max(review)
    return (
        entities.get_rated_album_reviews(snapshot)
        .dropna(subset=["day", "album_uri"])
        .groupBy("album_uri", "album_name")
        .agg(
            count("*").alias("n_reviews"),
            first_review["day"].alias("first_day"),
            last_review["day"].alias("last_day"),
            first_review["rating"].alias("first_rating"),
            last_review["rating"].alias("last_rating"),
            F.min("year").alias("earliest_year"),
            (first_review["labels"] != last_review["labels"]).alias("labels_changed"),
        )
        .filter(col("n_reviews") > 1)
    )


def sweep_thresholds(snapshot: DataFrame, step: int = 10) -> DataFrame:
    """Count the reviews, albums and artists of recent releases that meet each rating threshold.

    Each is counted once, in the bucket of the highest threshold it meets. This small set of counts
    is then accumulated into all lower thresholds.
    """
    recent_reviews = entities.get_rated_album_reviews(snapshot).filter(
        col("year") >= RECENT_YEAR
    )
    reviews = stage(recent_reviews.select("rating", "album_uri", "artists"))
    artist_reviews = reviews.withColumn("artist_uri", explode("artists"))
    capped_rating = least("rating", lit(BEST_RATING + 1))
    ratings_by_metric = {
        "n_at_least": reviews.select(capped_rating),
        "n_above": reviews.select(try_subtract(capped_rating, lit(1))),
        "n_albums": reviews.dropna()
        .groupBy("album_uri")
        .agg(F.max(capped_rating))
        .drop("album_uri"),
        "n_artists": artist_reviews.groupBy("artist_uri")
        .agg(F.max(capped_rating))
        .drop("artist_uri"),
    }
    # A sentinel row with the maximum rating and no counts ensures that every threshold appears.
    bucket_counts = snapshot.sparkSession.range(1).select(
        lit(BEST_RATING).alias("highest")
    )
    highest_threshold = floor_div(least("rating", lit(BEST_RATING)), step) * step
    for metric, ratings in ratings_by_metric.items():
        eligible_ratings = ratings.toDF("rating").filter(col("rating") >= 0)
        metric_counts = eligible_ratings.groupBy(
            highest_threshold.alias("highest")
        ).agg(count("*").alias(metric))
        bucket_counts = bucket_counts.unionByName(
            metric_counts, allowMissingColumns=True
        )
    thresholds = sequence(lit(0), col("highest").cast("int"), lit(step))
    return (
        bucket_counts.withColumn("threshold", explode(thresholds))
        .groupBy("threshold")
        .agg(*(zeroifnull(F.sum(metric)).alias(metric) for metric in ratings_by_metric))
    )


def year_end_top_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 50 highest-rated albums of each release year."""
    fields = [*entities.ALBUM_JOIN_FIELDS, "name"]
    return rank_albums_by_year(entities.read_snapshot(spark, data_dir, fields))


def artist_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's reviews."""
    fields = [*entities.ARTIST_JOIN_FIELDS, "name"]
    return summarize_artists(entities.read_snapshot(spark, data_dir, fields))


def label_year_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare record labels by rating per release year, with totals."""
    return compare_labels(
        entities.read_snapshot(spark, data_dir, [*entities.LABEL_JOIN_FIELDS, "name"])
    )


def author_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which authors rate the same artists higher or lower than their peers do."""
    fields = [*entities.ARTIST_JOIN_FIELDS, "author"]
    return measure_author_bias(entities.read_snapshot(spark, data_dir, fields))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track review volume and ratings per month, with a trailing twelve-month mean."""
    return summarize_monthly_ratings(
        entities.read_snapshot(spark, data_dir, entities.RATING_JOIN_FIELDS)
    )


def artist_rating_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each artist's rating changes between reviews, flagging career bests."""
    return build_artist_rating_history(
        entities.read_snapshot(spark, data_dir, entities.ARTIST_JOIN_FIELDS)
    )


def reissue_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find albums reviewed more than once and compare the first review with the latest."""
    fields = [*entities.ALBUM_JOIN_FIELDS, "name", "record_label"]
    return compare_reissues(entities.read_snapshot(spark, data_dir, fields))


def rating_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report qualifying counts at each rating threshold to help tune the playlist cutoff."""
    return sweep_thresholds(
        entities.read_snapshot(spark, data_dir, entities.ARTIST_JOIN_FIELDS)
    )
