"""The five-way join that finds highly rated recent releases among entity records.

A record qualifies for a role based on its populated fields, regardless of its kind or age, so
multiple versions of a URI fan out in the join. Each role is filtered, projected and deduplicated
before it is joined: an entity that was exported a million times enters the join once per version.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, explode, lit, size

from linernotes.functions.display import (
    SEARCH_PREFIX,
    full_release_name,
    link,
    search_url,
)
from linernotes.functions.times import year_at_least
from linernotes.model import RECENT_YEAR, TOP_RATING
from linernotes.operators.joins import skew_join

# For each role, a mapping from output column to source record column.
ROLES = {
    "review": {
        "review_uri": "uri",
        "release_uri": "item_reviewed",
        "rating_uri": "review_rating",
        "url": "url",
        "datePublished": "date_published",
        "author": "author",
    },
    "rating": {"rating_uri": "uri", "ratingValue": "rating_value"},
    "release": {
        "release_uri": "uri",
        "album_uri": "release_of",
        "releaseDatePublished": "date_published",
    },
    "album": {"album_uri": "uri", "albumName": "name", "artist_uris": "by_artist"},
    "artist": {"artist_uri": "uri", "artistName": "name"},
}
ROLE_FIELDS = tuple(
    dict.fromkeys(field for role in ROLES.values() for field in role.values())
)

_LISTED_COLUMNS = (
    "review_uri",
    "release_uri",
    "album_uri",
    "rating_uri",
    "url",
    "datePublished",
    "author",
    "releaseDatePublished",
    "ratingValue",
    "albumName",
    "artistName",
)


@dataclass(frozen=True)
class Criteria:
    """Filter criteria for top reviews. All three bounds are inclusive."""

    start_date: date = date(1979, 1, 1)
    min_rating: int = TOP_RATING
    min_year: int = RECENT_YEAR

    def published_in_time(self, date_published: Column) -> Column:
        """Check for `start_date` or later. ISO string comparison includes any time on that date."""
        return date_published >= self.start_date.isoformat()


ALL_TIME = Criteria()

# The criteria used by the standing playlist and its reports.
CURRENT_SEASON = Criteria(start_date=date(2016, 7, 1))


def matches_role(role: str, criteria: Criteria) -> Column:
    """Return a predicate for records that qualify for `role` under `criteria`."""
    published = col("date_published")
    is_review = col("item_reviewed").isNotNull() & col("review_rating").isNotNull()
    return {
        "review": is_review & criteria.published_in_time(published),
        "rating": col("rating_value") >= criteria.min_rating,
        "release": col("release_of").isNotNull()
        & year_at_least(published, criteria.min_year),
        "album": size("by_artist") > 0,
        "artist": lit(True),
    }[role]


def role_columns(role: str) -> list[Column]:
    """Return the source columns for `role`, aliased to their output names."""
    return [col(source).alias(name) for name, source in ROLES[role].items()]


def join_roles(roles: dict[str, DataFrame]) -> DataFrame:
    """Join each review to its rating, release, album and artists, with one row per combination.

    The artist list is exploded before its join, which makes that an equi-join like the others.
    """
    with_rating = skew_join(roles["review"], roles["rating"], "rating_uri")
    with_release = skew_join(with_rating, roles["release"], "release_uri")
    with_album = skew_join(with_release, roles["album"], "album_uri")
    credits = with_album.withColumn(
        "artist_uri", explode(array_distinct("artist_uris"))
    )
    return skew_join(credits, roles["artist"], "artist_uri")


def find_top_reviews(
    records: DataFrame, criteria: Criteria, search_prefix: str = SEARCH_PREFIX
) -> DataFrame:
    """Return the distinct joined rows that meet `criteria`, with three display columns first."""
    roles = {
        r: records.filter(matches_role(r, criteria)).select(role_columns(r))
        for r in ROLES
    }
    # Any record qualifies as an artist, so restrict that role to URIs credited on an album.
    credited_artists = (
        roles["album"].select(explode("artist_uris").alias("artist_uri")).distinct()
    )
    roles["artist"] = skew_join(
        roles["artist"], credited_artists, "artist_uri", "left_semi"
    )
    name = full_release_name("artistName", "albumName")
    return (
        join_roles({role: df.distinct() for role, df in roles.items()})
        .select(*_LISTED_COLUMNS)
        .distinct()
        .select(
            name.alias("fullAlbumName"),
            link("url", name).alias("a_tag"),
            link(search_url(name, search_prefix), lit("search")).alias("search_a_tag"),
            "*",
        )
    )
