"""The entity model: record types, their fields, and the site they describe.

Within the library, a *record* is a row with `uri`, `type_names` and the thirteen `FIELDS`, where a
link is stored as its target URI. The JSON-LD `{"@id": ...}` wrapper exists only in files and
landing tables; `linernotes.sources` removes and restores it.
"""

from dataclasses import dataclass
from enum import Enum, auto


@dataclass(frozen=True)
class Site:
    """The review site's base URL and the URI prefix of its entities."""

    url: str = "http://reviews.example"
    uri_base: str = "tag:music.example,2016:"

    @property
    def publisher_uri(self) -> str:
        """The publisher URI that every review references. It has no corresponding record."""
        return f"{self.url}/"


DEFAULT_SITE = Site()


class Shape(Enum):
    """A field's value type: text, an integer, a single link or a list of links."""

    TEXT = auto()
    INTEGER = auto()
    LINK = auto()
    LINKS = auto()


@dataclass(frozen=True)
class Field:
    """A record field: its column name, schema.org property name and value type."""

    name: str
    json_name: str
    shape: Shape


FIELDS = (
    Field("name", "name", Shape.TEXT),
    Field("url", "url", Shape.TEXT),
    Field("publisher", "publisher", Shape.LINK),
    Field("date_published", "datePublished", Shape.TEXT),
    Field("author", "author", Shape.LINKS),
    Field("best_rating", "bestRating", Shape.INTEGER),
    Field("rating_value", "ratingValue", Shape.INTEGER),
    Field("worst_rating", "worstRating", Shape.INTEGER),
    Field("by_artist", "byArtist", Shape.LINKS),
    Field("record_label", "recordLabel", Shape.LINKS),
    Field("release_of", "releaseOf", Shape.LINK),
    Field("item_reviewed", "itemReviewed", Shape.LINK),
    Field("review_rating", "reviewRating", Shape.LINK),
)
FIELD_NAMES = tuple(field.name for field in FIELDS)
LINK_FIELDS = tuple(
    field for field in FIELDS if field.shape in (Shape.LINK, Shape.LINKS)
)
RECORD_COLUMNS = ("uri", "type_names", *FIELD_NAMES)

# Sort key for records with the same URI; the last one is the current version.
RECORD_ORDER = ("exported_at", "run_id", "line_no")


@dataclass(frozen=True)
class Kind:
    """An entity type, its superclasses below Thing, and the fields of its records."""

    name: str
    parents: tuple[str, ...]
    fields: tuple[str, ...]

    @property
    def type_names(self) -> list[str]:
        """The names of this type and all its ancestors, sorted for deterministic serialization."""
        return sorted((self.name, *self.parents, "Thing", "Resource"))


# In order of precedence: a MusicGroup is also an Organization, but is classified as a MusicGroup.
KINDS = (
    Kind(
        "Review",
        ("CreativeWork",),
        (
            "url",
            "publisher",
            "date_published",
            "author",
            "item_reviewed",
            "review_rating",
        ),
    ),
    Kind(
        "MusicRelease",
        ("CreativeWork",),
        ("date_published", "record_label", "release_of"),
    ),
    Kind("MusicAlbum", ("CreativeWork",), ("name", "by_artist")),
    Kind("Rating", (), ("best_rating", "rating_value", "worst_rating")),
    Kind("MusicGroup", ("Organization",), ("name",)),
    Kind("Person", (), ("name", "url")),
    Kind("Organization", (), ("name",)),
)
OTHER_KIND = "Other"

# Ratings are scores out of ten, stored in hundredths of a point.
WORST_RATING = 0
BEST_RATING = 1000

# Default thresholds for a review to qualify for a playlist; jobs can override them.
TOP_RATING = 650
RECENT_YEAR = 2016

# Maximum number of tracks the streaming service accepts per request.
BATCH_SIZE = 100
