"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is any substring of `length` bytes, and its *anchor* (minimizer) is the minimum hash of
its substrings of a fixed, shorter length. Equal windows have equal anchors. Texts are split into
*segments* of consecutive windows with the same anchor, and segments are sharded by anchor, so
duplicates never span shards and the per-shard suffix arrays never need to be merged.

Bytes are shuffled to a shard only if they can affect the result. Segments with a unique anchor are
pruned, and identical segments are deduplicated before the shuffle. A skewed anchor, shared by many
distinct segments, is split by segmenting those again with a longer anchor length.
"""

from collections.abc import Iterator
from functools import partial, reduce
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from linernotes.llm.batches import flatten_bytes, split_batches
from linernotes.llm.columns import bind_once, text_or_empty
from linernotes.llm.shared_ids import split_by_id_uniqueness
from linernotes.llm.suffix_arrays import build_plcp_array, build_suffix_array
from linernotes.operators.joins import skew_join
from linernotes.session import shuffle_partitions
from linernotes.sources.scratch import drop_staged, stage

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BATCH = 1 << 16
# This byte never occurs in UTF-8, so it stops runs of a repeated byte at segment boundaries.
_SEPARATOR = b"\xff"

_SEGMENT_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "n_windows": pa.int64(),
        "anchor": pa.int64(),
        "digest": pa.binary(),
        "periodic": pa.bool_(),
    }
)
_SEGMENT_SCHEMA = (
    "document struct<doc_id long, version long>, offset long, copied boolean, "
    "start long, n_windows long, anchor long, digest binary, periodic boolean"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _iter_doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from 1 to `width` positions by doubling."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        yield shift
        covered += shift


def _compute_anchors(data: bytes, length: int, anchor_length: int) -> np.ndarray:
    """Return the anchor of each window of `data`."""
    hashes = np.frombuffer(data, np.uint8) * _HASH_MULTIPLIER
    for shift in _iter_doubling_shifts(anchor_length):
        left = hashes[:-shift]
        hashes = ((left ^ left >> 29) + hashes[shift:]) * _HASH_MULTIPLIER
    hashes = hashes.view(np.int64)
    for shift in _iter_doubling_shifts(length - anchor_length + 1):
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
    return hashes


def _iter_segments(data: bytes, length: int, anchor_length: int) -> Iterator[tuple]:
    max_windows = length - anchor_length + 1
    for batch_start in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        anchors = _compute_anchors(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + length - 1],
            length,
            anchor_length,
        )
        boundaries = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        for run_start, run_stop in pairwise([0, *boundaries.tolist(), len(anchors)]):
            for start in range(
                batch_start + run_start, batch_start + run_stop, max_windows
            ):
                n_windows = min(max_windows, batch_start + run_stop - start)
                segment = data[start : start + n_windows + length - 1]
                # Two windows of a segment can be equal only if the bytes common to all of them recur.
                is_periodic = (
                    segment.find(segment[n_windows - 1 : length], n_windows) >= 0
                )
                digest = blake2b(segment, digest_size=16).digest()
                yield start, n_windows, anchors.item(run_start), digest, is_periodic


def _split_into_segments(
    length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    max_bytes = min(1 << 22, (length - anchor_length + 1) << 15)
    for batch in split_batches(batches, ["data"], max_bytes):
        segments_per_row = [
            list(_iter_segments(data, length, anchor_length))
            for data in batch["data"].to_pylist()
        ]
        segments = pa.array(segments_per_row, pa.list_(_SEGMENT_TYPE))
        parent_rows = batch.select(["document", "offset", "copied"])
        parent_rows = parent_rows.take(segments.value_parent_indices())
        yield pa.record_batch(
            [*parent_rows.columns, *segments.values.flatten()],
            [*parent_rows.schema.names, *_SEGMENT_TYPE.names],
        )


def _find_candidate_segments(
    pieces: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the segments of `pieces` that may contain a repeated window, without their bytes."""
    segments = stage(
        pieces.mapInArrow(
            partial(_split_into_segments, length, anchor_length), _SEGMENT_SCHEMA
        )
    )
    is_shared = ((count("*") > 1) | F.max(col("periodic") | col("copied"))).alias(
        "shared"
    )
    shared_anchors = (
        segments.groupBy("anchor").agg(is_shared).filter("shared").select("anchor")
    )
    candidates = stage(skew_join(segments, shared_anchors, "anchor", "left_semi"))
    drop_staged(segments)
    return candidates


def _variants(segments: DataFrame) -> DataFrame:
    """Deduplicate segments by content, setting `copied` if it is known to occur more than once."""
    first_occurrence = F.min(struct("document", "offset", "start", "n_windows")).alias(
        "first"
    )
    is_duplicate = ((count("*") > 1) | F.max("copied")).alias("copied")
    variants = segments.groupBy("anchor", "digest").agg(first_occurrence, is_duplicate)
    return stage(variants.select("anchor", "digest", "copied", "first.*"))


def _get_unresolved_variants(
    variants: DataFrame, pieces: DataFrame, length: int
) -> DataFrame:
    """Return all variants of anchors that have a non-`copied` variant, as pieces with their bytes."""
    anchor_stats = variants.groupBy("anchor").agg(
        count("*").alias("n_variants"), F.min("copied").alias("decided")
    )
    request_struct = struct("start", "n_windows", "anchor", "copied", "n_variants")
    requests = (
        skew_join(variants, anchor_stats.filter("NOT decided"), "anchor")
        .groupBy("document", "offset")
        .agg(sort_array(collect_list(request_struct)).alias("requests"))
    )

    def extract_segment(data: Column, request: Column) -> Column:
        size = request["n_windows"] + length - 1
        return struct(
            (col("offset") + request["start"]).alias("offset"),
            substring(data, (request["start"] + 1).cast("int"), size.cast("int")).alias(
                "data"
            ),
            *(request[name].alias(name) for name in ("anchor", "copied", "n_variants")),
        )

    extracted = bind_once(
        col("data"),
        lambda data: transform("requests", lambda x: extract_segment(data, x)),
    )
    return stage(
        pieces.join(requests, ["document", "offset"]).select(
            "document", inline(extracted)
        )
    )


def _search_shard(segments: pa.Table, length: int) -> pa.Table:
    """Return the runs of repeated windows in a shard, omitting segments already marked `copied`."""
    data, offsets = flatten_bytes(segments["data"].combine_chunks())
    sizes = np.diff(offsets)
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(build_plcp_array(data, suffix_array)[suffix_array] < length)
    is_window = (np.arange(len(data)) < np.repeat(offsets[1:] - length, sizes))[
        suffix_array
    ]
    window_starts = suffix_array[is_window]
    group_ids = group_ids[is_window]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[window_starts] = np.bincount(group_ids)[group_ids] > 1
    is_repeated &= ~np.repeat(segments["copied"].to_numpy(), sizes)

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    segment_indices = np.searchsorted(offsets, starts, side="right") - 1
    return pa.table(
        {
            "document": segments["document"].take(segment_indices),
            "start": segments["offset"].to_numpy()[segment_indices]
            + starts
            - offsets[segment_indices],
            "n_windows": stops - starts,
        }
    )


def _search_shards(pieces: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    n_shards = pieces.count() * 3 * length // 2 // shard_bytes + 1
    shard_id = pmod(xxhash64("anchor"), lit(n_shards)).cast("int").alias("shard")
    terminated_data = concat("data", lit(_SEPARATOR)).alias("data")
    return stage(
        pieces.select(shard_id, "document", "offset", "copied", terminated_data)
        .repartitionById(shuffle_partitions(pieces.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda segments: _search_shard(segments, length),
            "document struct<doc_id long, version long>, start long, n_windows long",
        )
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return `(document, start, n_windows)` runs that cover exactly the repeated windows."""
    pieces = texts.withColumn("offset", lit(0).cast("long"))
    max_variants = max(2, shard_bytes // length // 8)
    run_dfs, searchable_dfs = [], []
    for anchor_length in sorted({length // 3 + 1, length - length // 25, length}):
        segments = _find_candidate_segments(pieces, length, anchor_length)
        variants = _variants(segments)
        duplicate_digests = variants.filter("copied").select("digest")
        duplicate_segments = skew_join(
            segments, duplicate_digests, "digest", "left_semi"
        )
        run_dfs.append(
            duplicate_segments.selectExpr(
                "document", "offset + start AS start", "n_windows"
            )
        )

        unresolved = _get_unresolved_variants(variants, pieces, length)
        # Once the anchor covers a whole window, variants share an anchor only on a hash collision.
        is_skewed = (col("n_variants") > max_variants) & lit(anchor_length < length)
        searchable_dfs.append(unresolved.filter(~is_skewed))
        pieces = unresolved.filter(is_skewed).select(pieces.columns)
        if pieces.isEmpty():
            break
    run_dfs.append(
        _search_shards(reduce(DataFrame.union, searchable_dfs), length, shard_bytes)
    )
    return reduce(DataFrame.union, run_dfs)


def _remove_repeated_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, ["data"]):
        spans_per_row, kept_bytes = [], []
        for data, runs in zip(
            batch["data"].to_pylist(), batch["runs"].to_pylist(), strict=True
        ):
            boundaries = []
            for run in runs or []:
                end = run["start"] + run["n_windows"] + length - 1
                if boundaries and run["start"] <= boundaries[-1]:
                    boundaries[-1] = max(boundaries[-1], end)
                else:
                    boundaries += [run["start"], end]
            starts, ends = boundaries[::2], boundaries[1::2]
            spans_per_row.append(list(zip(starts, ends, strict=True)))
            gaps = zip([0, *ends], [*starts, len(data)], strict=True)
            kept_bytes.append(b"".join(data[start:end] for start, end in gaps))
        yield (
            batch.select(["doc_id", "n_bytes"])
            .append_column("spans", pa.array(spans_per_row, _SPANS_TYPE))
            .append_column("kept", pa.array(kept_bytes, pa.binary()))
        )


def _with_document_key(texts: DataFrame, version: Column) -> DataFrame:
    """Replace `doc_id` with a non-null `document` key that identifies a single text."""
    document_key = struct("doc_id", version.cast("long").alias("version")).alias(
        "document"
    )
    return texts.select(document_key, "data")


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of `length` bytes that occurs more than once in the corpus.

    Returns each row's `doc_id`, its UTF-8 size `n_bytes`, the maximal removed `spans` as `(start,
    end)` byte offsets, and the remaining `kept` bytes, which may begin or end mid-character. All
    occurrences are removed, including those that overlap or are in the same document. Substrings
    never span documents, so texts shorter than `length` are unchanged. Duplicate rows count as
    separate occurrences.

    `shard_bytes` bounds per-task memory and never affects the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("data")
    )
    unique_id_df, shared_id_df = split_by_id_uniqueness(texts)
    unique_id_df = _with_document_key(unique_id_df, lit(0))
    shared_id_df = _with_document_key(shared_id_df, xxhash64("data"))
    deduplicated = shared_id_df.groupBy("document", "data").agg(
        (count("*") > 1).alias("copied")
    )
    distinct_docs = unique_id_df.withColumn("copied", lit(False)).union(deduplicated)
    sorted_runs = sort_array(collect_set(struct("start", "n_windows"))).alias("runs")
    runs = (
        _find_repeated_windows(distinct_docs, length, shard_bytes)
        .groupBy("document")
        .agg(sorted_runs)
    )
    return (
        skew_join(unique_id_df.union(shared_id_df), stage(runs), "document", "left")
        .select(
            "document.doc_id",
            F.length("data").cast("long").alias("n_bytes"),
            "data",
            "runs",
        )
        .mapInArrow(
            partial(_remove_repeated_spans, length),
            "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary",
        )
    )
