"""Flatten nested feed pages into results, entries and entity records.

A *result* is a non-null element of a page's `results`: one article. An *entry* is any element of a
result's `tombstone.albums`: one album that the article reviews. Positions are zero-based and count
null elements. All operators preserve the page columns, and only the cutoff requires a shuffle.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    date_sub,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from linernotes.functions import feed
from linernotes.functions.records import type_names_of
from linernotes.functions.times import day_start_millis, millis_to_iso, utc_day
from linernotes.model import (
    BEST_RATING,
    DEFAULT_SITE,
    FIELD_NAMES,
    KINDS,
    WORST_RATING,
    Site,
)
from linernotes.operators.joins import skew_join

LOOKBACK_DAYS = 2

# Sort keys for ordering results within a crawl, and for picking the latest of several duplicates.
CRAWL_ORDER = ("page_no", "page_id", "result_pos")
DEDUP_ORDER = ("fetched_at", "page_id", "result_pos")

# Fields that must be non-null in a valid entry, keyed by rejection reason.
_REQUIRED_FIELDS = {
    "no_id": "result.id",
    "no_url": "result.url",
    "no_timestamp": "result.timestamp",
    "no_album_id": "album_id",
    "no_score": "score",
    "no_year": "release_year",
}


def explode_results(pages: DataFrame) -> DataFrame:
    """Explode pages to one row per result, adding `result_pos` and `result`."""
    exploded = pages.select("*", posexplode("results").alias("result_pos", "result"))
    return exploded.drop("results").filter(col("result").isNotNull())


def explode_entries(results: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode results to one row per `entry`, with `entry_pos`, `album_id`, `score`, `release_year`.

    With `keep_empty`, a result without entries keeps one row in which all of these are null.
    """
    explode_fn = posexplode_outer if keep_empty else posexplode
    entries = results.select(
        "*", explode_fn("result.tombstone.albums").alias("entry_pos", "entry")
    )
    return entries.withColumns(
        {
            "album_id": feed.album_id(col("entry.album.artwork.default")),
            "score": feed.score(col("entry.rating.rating")),
            "release_year": feed.release_year(col("entry.labels_and_years")),
        }
    )


def _is_valid() -> Column:
    return reduce(and_, (col(field).isNotNull() for field in _REQUIRED_FIELDS.values()))


def get_valid_entries(results: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the entries that have all required fields, with their `review_uri`."""
    uri = feed.review_uri(site, col("result.id"), col("entry_pos"))
    return explode_entries(results).filter(_is_valid()).withColumn("review_uri", uri)


def get_rejected_entries(results: DataFrame) -> DataFrame:
    """Return the invalid entries, with all rejection `reasons` and their original content."""
    reasons = (
        when(col(field).isNull(), reason) for reason, field in _REQUIRED_FIELDS.items()
    )
    return (
        explode_entries(results)
        .filter(~_is_valid())
        .select(
            "crawl_id",
            "page_id",
            "result_pos",
            "entry_pos",
            col("result.id").alias("result_id"),
            array_compact(array(*reasons)).alias("reasons"),
            col("result").dropFields("tombstone").alias("result"),
            "entry",
        )
    )


def _with_credits(results: DataFrame, site: Site) -> DataFrame:
    return explode_entries(results, keep_empty=True).withColumns(
        {
            "authors": feed.author_mentions(site, col("result")),
            "artists": feed.artist_mentions(site, col("entry")),
            "labels": feed.label_mentions(site, col("entry")),
        }
    )


def _mentions_or_empty(condition: Column, mentions: Column) -> Column:
    return when(condition, mentions).otherwise(array())


def _authors_once_per_result() -> Column:
    return _mentions_or_empty(zeroifnull("entry_pos") == 0, col("authors"))


def extract_credit_mentions(results: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return `(kind, uri, name, url)` per author, artist or label mention, without validation."""
    mentions = concat(_authors_once_per_result(), "artists", "labels")
    return _with_credits(results, site).select(*results.columns, inline(mentions))


def entity_records(results: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Extract records of all seven entity kinds in a single pass over the results.

    A result yields its authors. A valid entry yields its artists, labels, album, rating, release
    and review; an invalid one yields nothing, so there are no dangling references. Records are not
    deduplicated. `entry_pos` and `record_pos` give the order within a result.
    """
    review_uri = feed.review_uri(site, col("result.id"), col("entry_pos"))
    # Only the date is computed differently across kinds, so derive each field once per entry as a
    # column of the same name. Each record then selects the fields that belong to its kind.
    entries = _with_credits(results, site).withColumns(
        {
            "publisher": lit(site.publisher_uri),
            "author": col("authors.uri"),
            "best_rating": lit(BEST_RATING).cast("bigint"),
            "rating_value": col("score"),
            "worst_rating": lit(WORST_RATING).cast("bigint"),
            "by_artist": col("artists.uri"),
            "record_label": col("labels.uri"),
            "release_of": feed.album_uri(site, col("album_id")),
            "item_reviewed": feed.release_uri(review_uri, col("entry_pos")),
            "review_rating": feed.rating_uri(review_uri),
            "review_date": millis_to_iso(col("result.timestamp")),
        }
    )
    entry_records = array(
        feed.mention(
            "MusicAlbum", col("release_of"), name=col("entry.album.display_name")
        ),
        feed.mention("Rating", col("review_rating")),
        feed.mention("MusicRelease", col("item_reviewed")),
        feed.mention(
            "Review", review_uri, url=feed.absolute_url(site, col("result.url"))
        ),
    )
    mentions = concat(
        _authors_once_per_result(),
        _mentions_or_empty(_is_valid(), concat("artists", "labels", entry_records)),
    )
    records = entries.select("*", posexplode(mentions).alias("record_pos", "record"))

    record_kind = col("record.kind")
    field_exprs = {name: col(name) for name in FIELD_NAMES} | {
        "name": col("record.name"),
        "url": col("record.url"),
        "date_published": when(record_kind == "Review", col("review_date")).otherwise(
            col("release_year")
        ),
    }
    fields = (
        when(
            record_kind.isin([kind.name for kind in KINDS if name in kind.fields]), expr
        ).alias(name)
        for name, expr in field_exprs.items()
    )
    return records.select(
        *results.drop("result").columns,
        "entry_pos",
        "record_pos",
        "record.uri",
        type_names_of(record_kind).alias("type_names"),
        *fields,
    )


def compute_lookback_cutoffs(pages: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Compute each crawl's `cutoff`: the UTC date of its first fetch minus `days`."""
    start_date = utc_day(F.min("fetched_at"))
    return pages.groupBy("crawl_id").agg(date_sub(start_date, days).alias("cutoff"))


def is_before_cutoff() -> Column:
    """Return whether the result is older than the `cutoff` date, or null if it has no timestamp."""
    return col("result.timestamp") < day_start_millis(col("cutoff"))


def with_stop_flag(results: DataFrame) -> DataFrame:
    """Add `stopped`, true for a crawl's first result older than `cutoff` and all that follow it.

    The stop position is computed by an aggregation and joined back, which avoids sorting the crawl.
    """
    position = struct(*CRAWL_ORDER)
    stop_positions = (
        results.filter(is_before_cutoff())
        .groupBy("crawl_id")
        .agg(F.min(position).alias("_stop"))
    )
    is_stopped = coalesce(position >= col("_stop"), lit(False))
    return skew_join(results, stop_positions, "crawl_id", "left").select(
        *results.columns, is_stopped.alias("stopped")
    )
