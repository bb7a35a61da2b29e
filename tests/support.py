"""Helpers for building small test inputs and comparing results."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from linernotes.model import DEFAULT_SITE, LINK_FIELDS
from linernotes.schemas import TABLES
from linernotes.sql_definitions import sql_definitions, build_statement

URI_BASE = DEFAULT_SITE.uri_base
START = datetime(2016, 10, 9, tzinfo=timezone.utc)

LARGE_INPUT_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def timestamp_at(hours):
    return START + timedelta(hours=hours)


def to_epoch_millis(dt):
    return int(dt.timestamp() * 1000)


def write_parquet(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])), path
    )
    return str(path)


def write_tables(data_dir, **tables):
    """Write every table to `data_dir` as Parquet, leaving those not in `tables` empty."""
    for table_name in TABLES:
        write_parquet(
            Path(data_dir) / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def as_links(value):
    if isinstance(value, list):
        return [as_links(item) for item in value]
    return {"@id": value} if isinstance(value, str) else value


def make_record(uri, kind, hours=0, **fields):
    """Build an `entity_records` row without a line number. Pass links as plain URIs."""
    links = {field.name: as_links(fields.get(field.name)) for field in LINK_FIELDS}
    export_metadata = {"run_id": hours, "exported_at": timestamp_at(hours)}
    return {"uri": uri, "type_names": [kind], **export_metadata, **fields, **links}


def with_line_numbers(records):
    return [{**record, "line_no": line_no} for line_no, record in enumerate(records)]


def make_review_records(
    key, rating=700, year="2016", date="2016-10-09T00:00:00Z", artists=("artist",)
):
    """Build records for the review `key` and its rating, release and album, but not its artists."""
    links = {"item_reviewed": f"{key}/release", "review_rating": f"{key}/rating"}
    return [
        make_record(
            key,
            "Review",
            url=f"http://reviews.example/{key}",
            date_published=date,
            **links,
        ),
        make_record(f"{key}/rating", "Rating", rating_value=rating),
        make_record(
            f"{key}/release",
            "MusicRelease",
            release_of=f"{key}/album",
            date_published=year,
        ),
        make_record(f"{key}/album", "MusicAlbum", name=key, by_artist=list(artists)),
    ]


def make_feed_entry(
    album_id=1, name="Album", rating="7.0", artists=("1",), year="2016"
):
    return {
        "album": {
            "display_name": name,
            "artists": [
                {"id": artist, "display_name": f"Artist {artist}"} for artist in artists
            ],
            "artwork": {"default": f"http://cdn.example/albums/{album_id}/cover.jpg"},
        },
        "rating": {"rating": rating},
        "labels_and_years": [{"year": year, "labels": [{"id": "5", "name": "Label"}]}],
    }


def make_feed_result(result_id, *entries, hours=0):
    return {
        "id": result_id,
        "url": f"/reviews/{result_id}/",
        "timestamp": to_epoch_millis(timestamp_at(hours)),
        "authors": [{"url": "/staff/ada/", "name": "Ada"}],
        "tombstone": {"albums": list(entries) or [make_feed_entry()]},
    }


def make_feed_page(page_id, *results, crawl_id=1, hours=0):
    return {
        "page_id": page_id,
        "crawl_id": crawl_id,
        "page_no": page_id,
        "fetched_at": timestamp_at(hours),
        "page_url": f"http://reviews.example/feed/{page_id}",
        "results": list(results),
    }


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of values for a single column."""
    rows = [tuple(row[column] for column in columns) for row in collect_dicts(df)]
    return sorted(row if len(columns) > 1 else row[0] for row in rows)


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(statement))


def query_sql_term(data_dir, term):
    """Return the rows of a shared subquery from the SQL definitions, such as `rated_reviews`."""
    return run_sql(data_dir, build_statement(term)).to_pylist()


def _normalize_type(data_type):
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table):
    def normalize_value(value):
        return value.timestamp() if isinstance(value, datetime) else value

    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(
        table.to_pylist(),
        key=lambda row: repr(
            [normalize_value(row[name]) for name in non_float_columns]
        ),
    )


def assert_same_table(actual, expected):
    """Assert Arrow tables have equal columns, types and rows, ignoring row order and rounding errors."""

    def get_column_types(table):
        return [(field.name, _normalize_type(field.type)) for field in table.schema]

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-6)
            if isinstance(value, float)
            else value
        )

    assert get_column_types(actual) == get_column_types(expected), (
        get_column_types(actual),
        get_column_types(expected),
    )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == {
            name: approx_if_float(value) for name, value in expected_row.items()
        }, (actual_row, expected_row)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def assert_matches_sql(df, query_name, data_dir):
    """Assert that `df` matches the SQL definition of `query_name` run on the tables in `data_dir`."""
    assert_same_table(df.toArrow(), run_sql(data_dir, sql_definitions()[query_name]))
