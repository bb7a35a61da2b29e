"""Registry of named queries that the CLI can run against a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linernotes.models import catalog_match, embeddings, recommendations, segments
from linernotes.models import ratings as rating_models
from linernotes.plans import (
    artist_network,
    crawl,
    end_to_end,
    entity_extracts,
    entity_history,
    entity_store,
    feed_reports,
    graph_reports,
    graph_store,
    matching,
    migration,
    playlist_reports,
    playlists,
    ratings,
    sketches,
    top_albums,
    top_reviews,
)
from linernotes.streaming import entities as entity_streams
from linernotes.streaming import feed as feed_streams
from linernotes.streaming import playlists as playlist_streams
from linernotes.streaming import reviews as review_streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query
    for query in (
        crawl.crawl_export,
        crawl.incremental_crawl_export,
        crawl.feed_entities,
        top_reviews.top_reviews,
        top_reviews.top_reviews_export,
        top_reviews.top_reviews_backfill,
        top_reviews.album_search_links_sql,
        top_reviews.top_review_funnel,
        top_albums.top_albums,
        top_albums.lines_to_top_albums,
        top_albums.turtle_to_top_albums,
        top_albums.top_albums_by_arg_set,
        playlists.playlist_replace,
        playlists.playlist_sync,
        playlists.playlist_requests,
        playlists.playlist_unique_tracks,
        playlists.weekly_top_playlists,
        end_to_end.feed_to_playlist,
        feed_reports.feed_response_audit,
        feed_reports.crawl_frontier,
        feed_reports.feed_entry_rejects,
        feed_reports.feed_review_facts,
        feed_reports.feed_credit_directory,
        feed_reports.feed_cutoff_filter,
        feed_reports.crawl_page_audit,
        feed_reports.feed_store_reconciliation,
        entity_store.entity_lines_load,
        entity_store.export_files_to_store,
        migration.legacy_export_migration,
        entity_store.distinct_entities,
        entity_store.current_entities,
        entity_store.entity_store_upsert,
        entity_extracts.review_documents,
        entity_extracts.orphan_entities,
        entity_extracts.review_graph_sample,
        entity_history.entity_name_history,
        entity_history.rating_revisions,
        entity_history.export_run_overlap,
        graph_store.entity_triples,
        graph_store.turtle_export,
        graph_store.graph_merge,
        graph_store.graph_change_set,
        graph_store.graph_type_inference,
        graph_store.graph_extract_acclaimed,
        graph_reports.triples_to_entities,
        graph_reports.graph_predicate_profile,
        graph_reports.graph_class_links,
        playlist_reports.playlist_album_hits,
        playlist_reports.playlist_diff,
        playlist_reports.playlist_coverage,
        playlist_reports.unmatched_album_names,
        ratings.year_end_top_albums,
        ratings.artist_rating_summary,
        ratings.label_year_ratings,
        ratings.author_rating_bias,
        ratings.monthly_rating_trend,
        ratings.artist_rating_trajectory,
        ratings.reissue_reviews,
        ratings.rating_threshold_sweep,
        artist_network.artist_collaborations,
        artist_network.artist_components,
        artist_network.artist_pagerank,
        artist_network.artist_hops_from_acclaimed,
        artist_network.artist_communities,
        sketches.approx_entity_counts,
        sketches.approx_rating_quantiles,
        sketches.approx_heavy_entities,
        matching.album_identity_clusters,
        matching.fuzzy_catalog_match,
        matching.near_duplicate_artists,
        matching.similar_artists,
        feed_streams.stream_crawl_export,
        feed_streams.stream_daily_review_stats,
        entity_streams.stream_entity_dedup,
        entity_streams.stream_entity_upsert,
        entity_streams.stream_graph_append,
        review_streams.stream_top_reviews,
        review_streams.stream_incomplete_reviews,
        playlist_streams.stream_playlist_sync,
        rating_models.rating_prediction,
        rating_models.top_review_classifier,
        catalog_match.catalog_match_model,
        recommendations.author_artist_recommendations,
        segments.artist_segments,
        embeddings.entity_embeddings,
    )
}
