"""Explicit schemas for the JSON documents and landing tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from linernotes.model import FIELDS, Shape

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _array_of_structs(**fields: DataType) -> ArrayType:
    return ArrayType(_struct(**fields))


_LINK = _struct(**{"@id": _TEXT})
_SHAPE_TYPES = {
    Shape.TEXT: _TEXT,
    Shape.INTEGER: _LONG,
    Shape.LINK: _LINK,
    Shape.LINKS: ArrayType(_LINK),
}

_FEED_ENTRIES = _array_of_structs(
    album=_struct(
        display_name=_TEXT,
        artists=_array_of_structs(id=_TEXT, display_name=_TEXT),
        artwork=_struct(default=_TEXT),
    ),
    rating=_struct(rating=_TEXT),
    labels_and_years=_array_of_structs(
        year=_TEXT, labels=_array_of_structs(id=_TEXT, name=_TEXT)
    ),
)
_FEED_RESULTS = _array_of_structs(
    id=_TEXT,
    url=_TEXT,
    timestamp=_LONG,
    authors=_array_of_structs(url=_TEXT, name=_TEXT),
    tombstone=_struct(albums=_FEED_ENTRIES),
)
_FETCH_FIELDS = {
    "crawl_id": _LONG,
    "page_no": _INT,
    "fetched_at": _TIME,
    "page_url": _TEXT,
}

FEED_DOCUMENT = _struct(next=_TEXT, results=_FEED_RESULTS)
ENTITY_DOCUMENT = _struct(
    uri=_TEXT,
    type=ArrayType(_TEXT),
    **{field.json_name: _SHAPE_TYPES[field.shape] for field in FIELDS},
)
TOP_REVIEW_DOCUMENT = _struct(
    fullAlbumName=_TEXT,
    a_tag=_TEXT,
    search_a_tag=_TEXT,
    review_uri=_TEXT,
    release_uri=_TEXT,
    album_uri=_TEXT,
    rating_uri=_TEXT,
    url=_TEXT,
    datePublished=_TEXT,
    author=ArrayType(_LINK),
    releaseDatePublished=_TEXT,
    ratingValue=_LONG,
    albumName=_TEXT,
    artistName=_TEXT,
)
ALBUM_LIST_DOCUMENT = _struct(fullAlbumName=_TEXT)

TABLES = {
    "feed_responses": _struct(
        response_id=_LONG, **_FETCH_FIELDS, http_status=_INT, body=_TEXT
    ),
    "feed_pages": _struct(
        page_id=_LONG, **_FETCH_FIELDS, next_url=_TEXT, results=_FEED_RESULTS
    ),
    "entity_records": _struct(
        uri=_TEXT,
        run_id=_LONG,
        line_no=_LONG,
        exported_at=_TIME,
        type_names=ArrayType(_TEXT),
        **{field.name: _SHAPE_TYPES[field.shape] for field in FIELDS},
    ),
    "entity_lines": _struct(file_path=_TEXT, line_no=_LONG, line_text=_TEXT),
    "graph_triples": _struct(s=_TEXT, p=_TEXT, o=_TEXT, o_kind=_TEXT, o_type=_TEXT),
    "query_args": _struct(arg_set=_TEXT, min_rating=_LONG),
    "class_parents": _struct(class_name=_TEXT, parent_name=_TEXT),
    "playlist_lines": _struct(
        playlist_id=_LONG, file_no=_LONG, line_no=_LONG, line_text=_TEXT
    ),
    "playlist_tracks": _struct(playlist_id=_LONG, slot=_LONG, track_uri=_TEXT),
    "catalog_albums": _struct(album_id=_TEXT, full_name=_TEXT, album_pos=_INT),
    "catalog_tracks": _struct(album_id=_TEXT, track_pos=_INT, track_uri=_TEXT),
    "match_labels": _struct(
        pair_id=_LONG, listed_name=_TEXT, catalog_name=_TEXT, is_match=BooleanType()
    ),
}
