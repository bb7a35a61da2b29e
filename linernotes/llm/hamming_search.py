"""Exact nearest neighbor search over binary codes, using incremental multi-index hashing.

A code is split into m segments, each the key of a hash table. Step t of a search probes table
t mod m for all keys at Hamming distance t div m from the query's key. Any code not yet seen after
that step differs in more than t bits, so a query terminates once its kth distance is at most t.

Spark keeps at most k rows per code, hash-partitions them into shards of bounded size, replicates
each block of queries to every shard, and merges the per-shard results.
"""

from collections.abc import Iterator
from itertools import count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    explode,
    get,
    length,
    lit,
    nanvl,
    pmod,
    sequence,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from linernotes.llm.batches import flatten_bytes, slice_by_size
from linernotes.operators.joins import skew_join
from linernotes.operators.ordering import top_n_per_group
from linernotes.session import shuffle_partitions
from linernotes.sources.scratch import stage

_MAX_SEGMENT_BITS = 20
_SEARCH_BATCH_SIZE = 1 << 18
_MIN_PARTITIONS = 4


def binary_quantize(vector: Column) -> Column:
    """Quantize each component to one bit, set if positive. Null or empty vectors return null."""

    def to_hex_digit(start: Column) -> Column:
        components = (nanvl(get(vector, start + bit), lit(0.0)) for bit in range(4))
        bits = (
            when(value > 0, 8 >> bit).otherwise(0)
            for bit, value in enumerate(components)
        )
        return F.hex(sum(bits))

    n_bits = (F.ceil(size(vector) / 8) * 8).cast("int")
    digits = transform(sequence(lit(0), n_bits - 1, lit(4)), to_hex_digit)
    return when(size(vector) > 0, unhex(array_join(digits, "")))


class _SegmentIndex:
    """An index of the rows of a code matrix, keyed by the bits from `start` to `stop`."""

    def __init__(self, codes: np.ndarray, start: int, stop: int) -> None:
        self._start, self._stop = start, stop
        keys = self._keys(codes)
        self._rows = np.argsort(keys).astype(np.int32)
        self._sizes = np.bincount(keys, minlength=1 << stop - start).astype(np.int32)
        self._ends = np.cumsum(self._sizes, dtype=np.int32)

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        keys = np.zeros(len(codes), np.int64)
        for byte_index in range(self._start // 8, ceil(self._stop / 8)):
            keys = keys << 8 | codes[:, byte_index]
        return (keys >> (-self._stop % 8)) & ((1 << self._stop - self._start) - 1)

    def lookup(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and row indices whose keys differ in exactly `radius` bits."""
        xor_masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(self._sizes))) == radius
        )
        keys = self._keys(queries)
        for query_slice in slice_by_size(
            np.full(len(keys), len(xor_masks)), _SEARCH_BATCH_SIZE
        ):
            buckets = (keys[query_slice, None] ^ xor_masks).ravel()
            probes = np.flatnonzero(self._sizes[buckets])
            buckets = buckets[probes]
            for probe_slice in slice_by_size(self._sizes[buckets], _SEARCH_BATCH_SIZE):
                sizes = self._sizes[buckets[probe_slice]]
                offsets = np.repeat(
                    self._ends[buckets[probe_slice]] - np.cumsum(sizes), sizes
                )
                query_indices = np.repeat(
                    query_slice.start + probes[probe_slice] // len(xor_masks), sizes
                )
                yield query_indices, self._rows[offsets + np.arange(len(offsets))]


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)


def _search_top_k(
    codes: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distances and indices of each query's `k` nearest codes, lowest index first on ties."""
    n_codes, n_bits = len(codes), 8 * codes.shape[1]
    n_segments = ceil(n_bits / min(n_codes.bit_length(), _MAX_SEGMENT_BITS))
    boundaries = [n_bits * i // n_segments for i in range(n_segments + 1)]
    tables = [_SegmentIndex(codes, start, stop) for start, stop in pairwise(boundaries)]
    code_words = _to_uint64_words(codes)
    query_words = _to_uint64_words(queries)

    # Pack each hit into one integer that sorts by query, distance and row. Placeholders sort last.
    query_stride = (n_bits + 2) * n_codes
    active_queries = np.arange(len(queries))
    top_k = (active_queries[:, None] + 1) * query_stride - np.arange(k, 0, -1)
    for step in count():
        radius, segment = divmod(step, n_segments)
        for query_indices, row_indices in tables[segment].lookup(
            queries[active_queries], radius
        ):
            query_indices = active_queries[query_indices]
            word_distances = np.bitwise_count(
                code_words[row_indices] ^ query_words[query_indices]
            )
            hits = (
                query_indices * query_stride
                + word_distances.sum(axis=1, dtype=np.int64) * n_codes
                + row_indices
            )
            is_better = hits < top_k[query_indices, -1]
            improved_queries = np.unique(query_indices[is_better])
            merged = np.union1d(hits[is_better], top_k[improved_queries])
            query_offsets = np.searchsorted(merged, improved_queries * query_stride)
            top_k[improved_queries] = merged[query_offsets[:, None] + np.arange(k)]
        active_queries = active_queries[
            top_k[active_queries, -1] % query_stride // n_codes > step
        ]
        if not len(active_queries):
            return np.divmod(top_k % query_stride, n_codes)


def _search_shard(shard: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    def to_code_matrix(table: pa.Table) -> np.ndarray:
        return flatten_bytes(table["code"].combine_chunks())[0].reshape(len(table), -1)

    k, shard = min(k, len(shard)), shard.sort_by("id")
    distances = row_indices = np.empty(0, np.int64)
    if k and len(query_block):
        distances, row_indices = _search_top_k(
            to_code_matrix(shard), to_code_matrix(query_block), k
        )
    return pa.table(
        {
            "code": query_block["code"].take(np.repeat(np.arange(len(query_block)), k)),
            "neighbor_id": shard["id"].take(row_indices.ravel()),
            "distance": distances.ravel(),
        }
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition rows by code and replicate them for each partition of the other input."""
    replicated = df.select(
        "*",
        length("code").alias("width"),
        pmod(xxhash64("code"), lit(n_partitions)).cast("int").alias(partition_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
    )
    return replicated.repartition(
        shuffle_partitions(df.sparkSession), "width", "shard", "block"
    )


def find_nearest_neighbors(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_bytes: int = 8 << 20,
    block_rows: int = 1 << 17,
) -> DataFrame:
    """Return each query's `k` nearest rows: `query_id`, 1-based `rank`, `neighbor_id`, `distance`.

    Both inputs are `(id, code)` rows with a binary code. Neighbors are ranked by Hamming distance,
    then by ascending id with nulls last. A query that is also in `corpus` matches itself.
    Only codes of equal length are compared, and null or empty codes are ignored in both inputs.
    Duplicate rows count once. Shard and block sizes never affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    corpus, queries = (
        df.select(col("id").cast("long"), "code").filter(length("code") > 0).distinct()
        for df in (corpus, queries)
    )
    # Among rows with the same code, only the first k can appear in any result.
    candidates = stage(
        top_n_per_group(corpus, ["code"], [asc_nulls_last("id")], k, "place").drop(
            "place"
        )
    )
    queries = stage(queries)
    n_bytes = candidates.select(F.sum(length("code"))).first()[0] or 0
    n_shards = _MIN_PARTITIONS + n_bytes // shard_bytes
    n_blocks = _MIN_PARTITIONS + queries.count() // block_rows

    group_keys = ["width", "shard", "block"]
    shards = _partition_and_replicate(candidates, "shard", n_shards, "block", n_blocks)
    query_blocks = _partition_and_replicate(
        queries.select("code").distinct(), "block", n_blocks, "shard", n_shards
    )
    shard_results = (
        shards.groupBy(group_keys)
        .cogroup(query_blocks.groupBy(group_keys))
        .applyInArrow(
            lambda shard, query_block: _search_shard(shard, query_block, k),
            "code binary, neighbor_id long, distance long",
        )
    )
    neighbors = top_n_per_group(
        shard_results, ["code"], ["distance", asc_nulls_last("neighbor_id")], k, "rank"
    )
    return skew_join(queries, neighbors, "code").select(
        col("id").alias("query_id"), "rank", "neighbor_id", "distance"
    )
