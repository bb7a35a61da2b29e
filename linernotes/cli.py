"""Run the review-data jobs from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linernotes.functions.display import SEARCH_PREFIX
from linernotes.model import DEFAULT_SITE, RECENT_YEAR, TOP_RATING, Site
from linernotes.models import catalog_match, ratings
from linernotes.operators import entities
from linernotes.operators.playlists import Catalog
from linernotes.operators.top_reviews import Criteria
from linernotes.operators.triples import min_rating_subquery
from linernotes.plans import (
    crawl,
    end_to_end,
    entity_extracts,
    entity_store,
    graph_store,
    migration,
    playlists,
    top_albums,
    top_reviews,
)
from linernotes.queries import QUERIES
from linernotes.schemas import TABLES
from linernotes.session import get_cli_session
from linernotes.sources import jsonld
from linernotes.sources.album_lists import read_album_lists
from linernotes.sources.feed import load_pages
from linernotes.sources.filesystem import publish_atomically, require_absent
from linernotes.sources.scratch import stage
from linernotes.sources.store import Table
from linernotes.sources.tables import empty_table, scan_table, stream_table
from linernotes.sources.turtle import read_turtle
from linernotes.streaming.entities import (
    start_entity_dedup,
    start_entity_upsert,
    start_graph_append,
)
from linernotes.streaming.feed import start_crawl_export, start_daily_review_stats
from linernotes.streaming.playlists import start_playlist_sync
from linernotes.streaming.reviews import start_incomplete_reviews, start_top_reviews

Args = argparse.Namespace
Argument = tuple[str, dict]
Command = Callable[[SparkSession, Args], None]

_COMMANDS: dict[str, tuple[Command, tuple[Argument, ...]]] = {}

# Stream name -> (start function, table that defines the input schema).
_STREAMS = {
    "crawl-export": (start_crawl_export, "feed_responses"),
    "daily-review-stats": (start_daily_review_stats, "feed_pages"),
    "entity-dedup": (start_entity_dedup, "entity_records"),
    "entity-upsert": (start_entity_upsert, "entity_records"),
    "top-reviews": (start_top_reviews, "entity_records"),
    "incomplete-reviews": (start_incomplete_reviews, "entity_records"),
    "graph-append": (start_graph_append, "entity_lines"),
    "playlist-sync": (start_playlist_sync, "playlist_lines"),
}

# Model name -> (training function, scoring function, table that defines the input schema).
_MODELS = {
    "rating": (ratings.train_rating_model, ratings.predict_ratings, "entity_records"),
    "top-review": (
        ratings.train_top_model,
        ratings.predict_top_chances,
        "entity_records",
    ),
    "catalog-match": (
        catalog_match.train_match_model,
        catalog_match.score_pairs,
        "match_labels",
    ),
}


def _argument(name: str, help_text: str, **options: object) -> Argument:
    return name, {"help": help_text, **options}


def _register_command(name: str, *arguments: Argument) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


_EXPORTS_HELP = "folder of JSON-LD export files, or an entity_lines table"
_SOURCE_ARG = _argument("source", _EXPORTS_HELP)
_PAGES_HELP = "folder of <crawl_id>/<page_no>.json files, or a feed_pages table"
_RECORDS_ARG = _argument(
    "records", "an entity_records table, such as store-exports writes"
)
_OUTPUT_ARG = _argument("output", "where to write; any URL that Hadoop understands")
_START_DATE_ARG = _argument(
    "start_date", "earliest review date, YYYY-MM-DD", type=date.fromisoformat
)
_CATALOG_ARG = _argument(
    "--catalog", "data folder with the two catalogue tables", required=True
)
_PATTERN_ARG = _argument(
    "--pattern", "which files to read", default=jsonld.EXPORT_FILES
)
_THRESHOLD_ARGS = (
    _argument("--min-rating", "lowest rating, of 1000", type=int, default=TOP_RATING),
    _argument("--min-year", "earliest release year", type=int, default=RECENT_YEAR),
)
_RESULT_OUTPUT_ARG = _argument(
    "--output", "new folder for the result as Parquet; else some rows are shown"
)
_MODEL_ARGS = (
    _argument("model", "which model", choices=_MODELS),
    _argument(
        "source", "a match_labels table for catalog-match, else an entity_records table"
    ),
    _argument("location", "the model's folder"),
)
_SITE_ARGS = (
    _argument("--site-url", "root of the review site", default=DEFAULT_SITE.url),
    _argument("--uri-base", "prefix of all entity uris", default=DEFAULT_SITE.uri_base),
)


def _site_from_args(args: Args) -> Site:
    return Site(args.site_url.rstrip("/"), args.uri_base)


def _criteria_from_args(args: Args) -> Criteria:
    return Criteria(args.start_date, args.min_rating, args.min_year)


def _read_entity_records(spark: SparkSession, args: Args) -> DataFrame:
    return scan_table(spark, args.records, "entity_records")


def _start_from_argument(table_name: str) -> Argument:
    return _argument(
        "--start-from", f"{table_name} table to begin with, if the target is new"
    )


def _read_initial_rows(spark: SparkSession, args: Args, table_name: str) -> DataFrame:
    return (
        scan_table(spark, args.start_from, table_name)
        if args.start_from
        else empty_table(spark, table_name)
    )


def _deliver(
    spark: SparkSession, args: Args, compute_result: Callable[[], DataFrame]
) -> None:
    if args.output:
        require_absent(spark, args.output)
        publish_atomically(spark, args.output, compute_result().write.parquet)
    else:
        compute_result().show(truncate=60)


def _parse_utc_midnight(text: str) -> datetime:
    return datetime.combine(date.fromisoformat(text), time(), timezone.utc)


@_register_command(
    "export-crawls",
    _argument(
        "source", "folder of <crawl_id>/<page_no>.json files, or a feed_responses table"
    ),
    _OUTPUT_ARG,
    *_SITE_ARGS,
)
def _export_crawls(spark: SparkSession, args: Args) -> None:
    """Export fetched feed documents as JSON-LD lines, one folder per crawl."""
    crawl.export_crawls(spark, args.source, args.output, _site_from_args(args))


@_register_command(
    "export-recent",
    _argument("source", _PAGES_HELP),
    _OUTPUT_ARG,
    _argument(
        "--cutoff",
        "fixed date in place of the two-day look-back",
        type=date.fromisoformat,
    ),
    *_SITE_ARGS,
)
def _export_recent(spark: SparkSession, args: Args) -> None:
    """Export each new crawl, stopping at its first review older than the cutoff."""
    crawl.export_recent_reviews(
        spark, args.source, args.output, args.cutoff, _site_from_args(args)
    )


@_register_command(
    "top-reviews",
    _START_DATE_ARG,
    _OUTPUT_ARG,
    _argument("--input", _EXPORTS_HELP, required=True),
    _PATTERN_ARG,
    *_THRESHOLD_ARGS,
    _argument(
        "--search-prefix", "how the player's search links begin", default=SEARCH_PREFIX
    ),
)
def _export_top_reviews(spark: SparkSession, args: Args) -> None:
    """Export top-rated recent releases as JSON to <output>/minDate=<start_date>."""
    top_reviews.export_top_reviews(
        spark,
        args.input,
        args.output,
        _criteria_from_args(args),
        args.pattern,
        args.search_prefix,
    )


@_register_command(
    "backfill",
    _RECORDS_ARG,
    _OUTPUT_ARG,
    _argument(
        "start_dates", "one list is made for each", type=date.fromisoformat, nargs="+"
    ),
    *_THRESHOLD_ARGS,
)
def _backfill(spark: SparkSession, args: Args) -> None:
    """Backfill the top reviews for each start date that has no output yet."""
    criteria = Criteria(min_rating=args.min_rating, min_year=args.min_year)
    top_reviews.backfill_top_reviews(
        _read_entity_records(spark, args), args.output, args.start_dates, criteria
    )


@_register_command("export-turtle", _SOURCE_ARG, _OUTPUT_ARG)
def _export_turtle(spark: SparkSession, args: Args) -> None:
    """Convert JSON-LD lines to one set of triples in <output>/graph.ttl."""
    graph_store.export_turtle(spark, args.source, args.output)


@_register_command(
    "top-albums",
    _argument(
        "source", f"{_EXPORTS_HELP}, or the .ttl folder that export-turtle wrote"
    ),
    _OUTPUT_ARG,
    _argument("--above", "rating to exceed, of 1000", type=int, default=TOP_RATING),
    _argument("--query-args", "a query_args table to take that bound from instead"),
    _argument(
        "--arg-set", "which of its rows to use", default=top_albums.DEFAULT_ARG_SET
    ),
)
def _rank_top_albums(spark: SparkSession, args: Args) -> None:
    """Rank the albums rated above a threshold, highest first, in the table <output>/ranking."""
    threshold = args.above
    if args.query_args:
        threshold = min_rating_subquery(
            scan_table(spark, args.query_args, "query_args"), args.arg_set
        )
    if args.source.rstrip("/").endswith(".ttl"):
        triples = read_turtle(spark, args.source)
    else:
        triples = graph_store.store_triples(
            spark, args.source, f"{args.output}/graph"
        ).read()
    Table(spark, f"{args.output}/ranking").replace(
        top_albums.rank_albums(triples, threshold)
    )


@_register_command(
    "sync-playlists",
    _argument(
        "inputs", "album-list files in order, or one playlist_lines table", nargs="+"
    ),
    _argument("--target", "the playlist table to update", required=True),
    _argument("--playlist-id", "the playlist that the files fill", type=int),
    _CATALOG_ARG,
    _start_from_argument("playlist_tracks"),
    _argument(
        "--requests",
        "table to replace with the calls that replay the sync on the service",
    ),
)
def _sync_playlists(spark: SparkSession, args: Args) -> None:
    """Replace each listed playlist with the tracks of its albums."""
    lines = read_album_lists(spark, args.inputs, args.playlist_id)
    target = playlists.open_playlists(
        _read_initial_rows(spark, args, "playlist_tracks"), args.target
    )
    tracks = playlists.sync_playlists(lines, Catalog.read(spark, args.catalog), target)
    if args.requests:
        requests = playlists.build_service_requests(lines, tracks.filter("replaced"))
        Table(spark, args.requests).replace(requests)


@_register_command(
    "weekly-playlists",
    _RECORDS_ARG,
    _OUTPUT_ARG,
    _CATALOG_ARG,
    _argument(
        "--weeks", "rebuild only these days' weeks", type=date.fromisoformat, nargs="+"
    ),
)
def _build_weekly_playlists(spark: SparkSession, args: Args) -> None:
    """Build a playlist for each week's top-rated releases."""
    records = _read_entity_records(spark, args)
    catalog = Catalog.read(spark, args.catalog)
    playlists.publish_weekly_playlists(records, catalog, args.output, args.weeks or ())


@_register_command(
    "feed-to-playlist",
    _START_DATE_ARG,
    _OUTPUT_ARG,
    _argument("--input", _PAGES_HELP, required=True),
    _CATALOG_ARG,
    *_THRESHOLD_ARGS,
    *_SITE_ARGS,
)
def _feed_to_playlist(spark: SparkSession, args: Args) -> None:
    """Run the end-to-end pipeline from feed pages to the table <output>/playlist."""
    pages = load_pages(spark, args.input, args.output)
    catalog = Catalog.read(spark, args.catalog)
    end_to_end.run_pipeline(
        pages, catalog, args.output, _criteria_from_args(args), _site_from_args(args)
    )


@_register_command("load-lines", _SOURCE_ARG, _OUTPUT_ARG, _PATTERN_ARG)
def _load_lines(spark: SparkSession, args: Args) -> None:
    """Load new export files into a typed table, accounting for every line."""
    entity_store.load_export_files(spark, args.source, args.output, args.pattern)


@_register_command(
    "store-exports",
    _SOURCE_ARG,
    _argument("store", "the entity_records table to add to"),
    _argument(
        "--load-date",
        "for exports not named by date; else today",
        type=date.fromisoformat,
    ),
)
def _store_exports(spark: SparkSession, args: Args) -> None:
    """Append new export files to the entity store read by sql, backfill and compact."""
    load_date = args.load_date or datetime.now(timezone.utc).date()
    entity_store.store_export_files(spark, args.source, args.store, load_date)


@_register_command("migrate-exports", _SOURCE_ARG, _OUTPUT_ARG)
def _migrate_exports(spark: SparkSession, args: Args) -> None:
    """Migrate the export files under v=0 to the current format, under <output>/v=1."""
    migration.migrate_exports(spark, args.source, args.output)


@_register_command("compact", _RECORDS_ARG, _OUTPUT_ARG)
def _compact(spark: SparkSession, args: Args) -> None:
    """Deduplicate the entity records and write them to a table."""
    entity_store.compact_records(_read_entity_records(spark, args), args.output)


@_register_command("publish-current", _RECORDS_ARG, _OUTPUT_ARG)
def _publish_current(spark: SparkSession, args: Args) -> None:
    """Write each entity's latest record to a table partitioned by kind."""
    entity_store.publish_current(_read_entity_records(spark, args), args.output)


@_register_command(
    "merge-pages",
    _argument("pages", _PAGES_HELP),
    _argument("store", "the entity store to update"),
    _start_from_argument("entity_records"),
    *_SITE_ARGS,
)
def _merge_pages(spark: SparkSession, args: Args) -> None:
    """Upsert the entities from feed pages into the entity store."""
    store = entity_store.open_store(
        _read_initial_rows(spark, args, "entity_records"), args.store
    )
    entity_store.merge_pages(
        store, load_pages(spark, args.pages, args.store), _site_from_args(args)
    )


@_register_command("export-documents", _RECORDS_ARG, _OUTPUT_ARG)
def _export_documents(spark: SparkSession, args: Args) -> None:
    """Write one self-contained JSON document per review."""
    entity_extracts.export_documents(_read_entity_records(spark, args), args.output)


@_register_command("sweep-orphans", _RECORDS_ARG, _OUTPUT_ARG)
def _remove_orphans(spark: SparkSession, args: Args) -> None:
    """Write a table of the current records that are reachable from a review."""
    entity_extracts.remove_orphans(_read_entity_records(spark, args), args.output)


@_register_command(
    "sample",
    _RECORDS_ARG,
    _OUTPUT_ARG,
    _argument("--share", "share of the reviews to pick", type=float, default=0.1),
)
def _sample(spark: SparkSession, args: Args) -> None:
    """Write a deterministic sample of reviews and their linked entities as JSON-LD lines."""
    entity_extracts.sample_reviews(
        _read_entity_records(spark, args), args.output, args.share
    )


@_register_command(
    "merge-graph",
    _SOURCE_ARG,
    _argument("graph", "the graph table to update"),
    _start_from_argument("graph_triples"),
)
def _merge_graph(spark: SparkSession, args: Args) -> None:
    """Merge the triples from export files into the stored graph, skipping duplicates."""
    graph_table = graph_store.open_graph(
        _read_initial_rows(spark, args, "graph_triples"), args.graph
    )
    graph_store.merge_exports(spark, args.source, graph_table)


@_register_command(
    "graph-changes",
    _RECORDS_ARG,
    _OUTPUT_ARG,
    _argument("old", "date of the published graph", type=_parse_utc_midnight),
    _argument("new", "date of its next edition", type=_parse_utc_midnight),
)
def _export_graph_changes(spark: SparkSession, args: Args) -> None:
    """Write the triples to delete and insert between two snapshots of the graph."""
    graph_store.export_changes(
        _read_entity_records(spark, args), args.output, args.old, args.new
    )


@_register_command(
    "stream",
    _argument("job", "which stream to run", choices=_STREAMS),
    _argument("source", "the folder in which input lands"),
    _OUTPUT_ARG,
    _argument(
        "--interval", "keep running, with a batch every so often, such as '5 minutes'"
    ),
    _argument("--files-per-batch", "the most input files in one batch", type=int),
    _argument(
        "--catalog", "for playlist-sync: data folder with the two catalogue tables"
    ),
)
def _run_stream(spark: SparkSession, args: Args) -> None:
    """Process the input that has arrived since the stream last ran on this output."""
    start_stream, table_name = _STREAMS[args.job]
    if start_stream is start_playlist_sync:
        if not args.catalog:
            raise ValueError("playlist-sync needs --catalog")
        start_stream = partial(start_stream, catalog=Catalog.read(spark, args.catalog))
    if table_name == "entity_lines":
        stream_df = jsonld.stream_lines(spark, args.source, args.files_per_batch)
    else:
        stream_df = stream_table(spark, args.source, table_name, args.files_per_batch)
    start_stream(stream_df, args.output, args.interval).awaitTermination()


@_register_command("train", *_MODEL_ARGS)
def _train(spark: SparkSession, args: Args) -> None:
    """Train a model on all rated reviews or labelled pairs, and save it to a new folder."""
    train_fn, _, table_name = _MODELS[args.model]
    train_df = scan_table(spark, args.source, table_name)
    if table_name == "entity_records":
        train_df = stage(
            entities.get_rated_album_reviews(entities.build_snapshot(train_df))
        )
    train_fn(train_df, args.location)


@_register_command("score", *_MODEL_ARGS, _RESULT_OUTPUT_ARG)
def _score(spark: SparkSession, args: Args) -> None:
    """Score all reviews or pairs with a saved model, whether or not they are labelled."""
    _, score_fn, table_name = _MODELS[args.model]
    input_df = scan_table(spark, args.source, table_name)
    if table_name == "entity_records":
        input_df = entities.get_all_reviews(entities.build_snapshot(input_df))
    _deliver(spark, args, partial(score_fn, input_df, args.location))


@_register_command(
    "show",
    _argument("table", "a table or quarantine that a job wrote"),
    _RESULT_OUTPUT_ARG,
)
def _show(spark: SparkSession, args: Args) -> None:
    """Show the current rows of a table, or export them as unpartitioned Parquet."""
    _deliver(
        spark, args, lambda: spark.read.parquet(args.table).drop("commit", "bucket")
    )


@_register_command(
    "sql",
    _RECORDS_ARG,
    _argument("statement", "a query in Spark SQL"),
    _RESULT_OUTPUT_ARG,
)
def _run_sql(spark: SparkSession, args: Args) -> None:
    """Query the view `objects`, with the functions fullReleaseName, searchURL and link."""
    top_reviews.register_sql(_read_entity_records(spark, args))
    _deliver(spark, args, partial(spark.sql, args.statement))


@_register_command(
    "query",
    _argument("name", "one of the queries below", choices=QUERIES, metavar="name"),
    _argument(
        "data_dir",
        "folder with <table>.parquet for those needed of: " + ", ".join(TABLES),
    ),
    _RESULT_OUTPUT_ARG,
)
def _query(spark: SparkSession, args: Args) -> None:
    """Run a named query on a data folder."""
    _deliver(spark, args, partial(QUERIES[args.name], spark, args.data_dir))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each command handler's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="linernotes", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    raw_formatter = argparse.RawDescriptionHelpFormatter
    for name, (handler, arguments) in _COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, formatter_class=raw_formatter
        )
        subparser.set_defaults(run=handler)
        for arg_name, options in arguments:
            subparser.add_argument(arg_name, **options)
    query_descriptions = (
        f"  {name}\n      {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_descriptions])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command-line arguments by default) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("linernotes").setLevel(logging.INFO)
    try:
        args.run(get_cli_session(f"linernotes {args.command}"), args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        sys.exit(f"linernotes {args.command}: {error}")
