"""Expressions that parse the feed's album entries and build entity URIs from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    coalesce,
    concat,
    flatten,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from linernotes.functions.lists import or_empty
from linernotes.model import Site


def album_id(artwork_url: Column) -> Column:
    """Extract the digits after the last `/albums/` in the artwork URL, the feed's only album id."""
    return nullif(regexp_extract(artwork_url, r"(?s)^.+/albums/([0-9]+)", 1), lit(""))


def score(raw_rating: Column) -> Column:
    """Parse a rating out of ten into hundredths, truncated to an integer; null if malformed.

    Decimal arithmetic converts `8.29` to 829, whereas a double would give 828.
    """
    rating = regexp_extract(raw_rating, r"^[0-9]+(\.[0-9]{1,2})?", 0).try_cast(
        "decimal(5,2)"
    )
    return when(
        raw_rating.rlike(r"^[0-9]{1,3}(\.[0-9]+)?\z"), (rating * 100).cast("bigint")
    )


def release_year(labels_and_years: Column) -> Column:
    """Return the minimum year as a string. `2015/2016` maps to `2015`, a null year to `"None"`."""
    return array_min(
        transform(
            labels_and_years["year"],
            lambda year: substring_index(coalesce(year, lit("None")), "/", 1),
        )
    )


def absolute_url(site: Site, path: Column) -> Column:
    """Convert a root-relative path to an absolute URL."""
    return concat(lit(site.url), path)


def next_page_url(site: Site, link: Column | str) -> Column:
    """Resolve a page's `next` link to a URL; null on the last page."""
    target = nullif(link, lit(""))
    return when(target.startswith("/"), absolute_url(site, target)).otherwise(target)


def resolve_link(site: Site, page_url: Column, link: Column) -> Column:
    """Resolve a link against `page_url` and strip its fragment; null for an empty link."""

    def extract(url: Column, pattern: str) -> Column:
        return regexp_extract(url, pattern, 0)

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = regexp_replace(path, r"/[^/]*\z", "")
        child = concat(path, lit("/"), segment)
        return when(segment == "..", parent).when(segment == ".", path).otherwise(child)

    target = nullif(extract(link, "^[^#]*"), lit(""))
    origin = coalesce(
        nullif(extract(page_url, "^[^/?#]+//[^/?#]*"), lit("")), lit(site.url)
    )
    base_path = regexp_extract(page_url, "^(?:[^/?#]+//[^/?#]*+)?+([^?#]*)/", 1)
    segments = split(
        regexp_replace(extract(target, "^[^?]*"), r"(?<![^/])\.\.?\z", "$0/"), "/"
    )
    return (
        when(target.rlike("^[A-Za-z][-+.A-Za-z0-9]*:"), target)
        .when(target.startswith("//"), concat(extract(origin, "^[^/]*"), target))
        .when(target.startswith("/"), concat(origin, target))
        .when(target.startswith("?"), concat(extract(page_url, "^[^?#]*"), target))
        .otherwise(
            concat(
                origin,
                aggregate(segments, base_path, apply_segment),
                extract(target, r"(?s)\?.*"),
            )
        )
    )


def _build_uri(site: Site, collection: str, *parts: Column) -> Column:
    return concat(
        lit(site.uri_base + collection), *(part.cast("string") for part in parts)
    )


def review_uri(site: Site, result_id: Column, entry_pos: Column) -> Column:
    """Build a review URI. An article has one review per album, identified by entry position."""
    return _build_uri(site, "review/", result_id, lit("/"), entry_pos)


def release_uri(review: Column, entry_pos: Column) -> Column:
    """Build a release URI as a fragment of the review URI, since the feed has no release ids."""
    return concat(review, lit("#itemReviewed/"), entry_pos.cast("string"))


def rating_uri(review: Column) -> Column:
    """Build a rating URI as a fragment of the review URI."""
    return concat(review, lit("#reviewRating"))


def album_uri(site: Site, album: Column) -> Column:
    """Build the URI for an `album_id`, shared by all reviews of the album."""
    return _build_uri(site, "album/", album)


def mention(
    kind: str, uri: Column, name: Column | None = None, url: Column | None = None
) -> Column:
    """Build a `struct<kind, uri, name, url>` for one occurrence of an entity in the feed."""
    null_string = lit(None).cast("string")
    return struct(
        lit(kind).alias("kind"),
        uri.alias("uri"),
        (null_string if name is None else name).alias("name"),
        (null_string if url is None else url).alias("url"),
    )


def _filter_mentions_with_uri(mentions: Column) -> Column:
    return or_empty(F.filter(mentions, lambda x: x["uri"].isNotNull()))


def author_mentions(site: Site, result: Column) -> Column:
    """Extract a result's authors that have a URL, in feed order."""

    def to_mention(author: Column) -> Column:
        uri = _build_uri(site, "", ltrim(author["url"], lit("/")))
        return mention("Person", uri, author["name"], absolute_url(site, author["url"]))

    return _filter_mentions_with_uri(transform(result["authors"], to_mention))


def artist_mentions(site: Site, entry: Column) -> Column:
    """Extract an entry's artists that have an id, in feed order."""

    def to_mention(artist: Column) -> Column:
        return mention(
            "MusicGroup",
            _build_uri(site, "artists/", artist["id"]),
            artist["display_name"],
        )

    return _filter_mentions_with_uri(transform(entry["album"]["artists"], to_mention))


def label_mentions(site: Site, entry: Column) -> Column:
    """Extract an entry's record labels that have an id, across all years, in feed order."""

    def to_mention(label: Column) -> Column:
        return mention(
            "Organization", _build_uri(site, "label/", label["id"]), label["name"]
        )

    labels = flatten(array_compact(entry["labels_and_years"]["labels"]))
    return _filter_mentions_with_uri(transform(labels, to_mention))
