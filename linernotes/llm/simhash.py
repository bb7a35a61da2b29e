"""Near-duplicate detection using 64-bit SimHash with pigeonring filtering.

The bits are partitioned into m segments arranged in a ring. If two fingerprints are within Hamming
distance d, there is a starting segment from which the first l segments differ in at most l * d / m
bits, for every l. With m = 2d + 1, the first two segments of that chain match, as does one of the
next two. Those three segments form the bucket key. A candidate pair from a bucket must satisfy the
bound along the rest of the chain before its full distance is computed.

Members of a bucket differ only in the bits outside its key, so an oversized bucket is split again
using a smaller ring over those bits. Buckets are never truncated, so no matching pair is missed.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from linernotes.llm.columns import (
    ascii_lower,
    bind_once,
    nested_literal,
    matches,
    text_hash,
    text_or_empty,
)
from linernotes.operators.graphs import connected_components
from linernotes.operators.joins import skew_join
from linernotes.sources.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ALL_BITS = -1
# Chains are literals in the query plan. Up to this distance they number in the thousands at most.
_MAX_DISTANCE = 3
_HASHES_PER_BATCH = 1 << 15
_RINGS_SCHEMA = "array<array<struct<rest long, prefixes array<long>>>>"


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                concat_ws(" ", F.slice(words, start, shingle_words))
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    return bind_once(matches(ascii_lower(text), WORD_PATTERN), hash_shingles)


def _bitwise_majority(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = pa.array(
            [_bitwise_majority(row.values.to_numpy()) for row in batch["hashes"]],
            pa.int64(),
        )
        yield batch.drop_columns("hashes").append_column("fingerprint", fingerprints)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `doc_id`, `text_hash` and SimHash `fingerprint`.

    A fingerprint bit is set if it is set in more than half of the shingle hashes. A text shorter
    than a shingle counts as one shingle, and a text with no words has fingerprint 0.
    """
    hashes = _shingle_hashes(text_or_empty(), shingle_words).alias("hashes")
    return docs.select(col("doc_id").cast("long"), text_hash(), hashes).mapInArrow(
        _fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def _iter_ring_chains(free_mask: int, n_segments: int) -> Iterator[dict]:
    """Yield the non-key bits (`rest`) and prefix masks of each chain in a ring over `free_mask`."""
    bits = [
        1 << pos if pos < 63 else -1 << pos for pos in range(64) if free_mask >> pos & 1
    ]
    ring = [reduce(or_, bits[i::n_segments], 0) for i in range(n_segments)]
    for start in range(n_segments):
        chain = ring[start:] + ring[:start]
        for third_segment in chain[2:4] if n_segments > 3 else [0]:
            non_key_mask = free_mask & ~(chain[0] | chain[1] | third_segment)
            yield {"rest": non_key_mask, "prefixes": list(accumulate(chain, or_))}


def _find_pairs_in_buckets(
    members: DataFrame, max_distance: int, n_segments: int
) -> DataFrame:
    """Return the pairs within `max_distance` in each bucket. Bucket sizes must be bounded."""
    buckets = members.groupBy("bucket", "prefixes").agg(
        sort_array(collect_set("fingerprint")).alias("members")
    )
    pairs = buckets.select("*", posexplode("members").alias("n_before", "dst")).select(
        "prefixes", "dst", explode(F.slice("members", 1, col("n_before"))).alias("src")
    )
    diff_bits = col("src").bitwiseXOR(col("dst"))
    for prefix_length in range(3, n_segments):
        prefix_distance = bit_count(
            diff_bits.bitwiseAND(col("prefixes")[prefix_length - 1])
        )
        pairs = pairs.filter(
            prefix_distance <= prefix_length * max_distance // n_segments
        )
    return pairs.filter(bit_count(diff_bits) <= max_distance).select("src", "dst")


def find_similar_fingerprint_pairs(
    df: DataFrame, max_distance: int = 2, max_bucket_size: int = 32
) -> DataFrame:
    """Return each `(src, dst)` pair of distinct `fingerprint` values within `max_distance` bits once.

    Buckets larger than `max_bucket_size` are split again, which never affects the result.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_DISTANCE}")
    n_segments = 2 * max(max_distance, 1) + 1
    members = df.select("fingerprint", lit(_ALL_BITS).cast("long").alias("free"))
    free_masks, pair_dfs = [_ALL_BITS], []
    while free_masks:
        rings = nested_literal(
            [list(_iter_ring_chains(mask, n_segments)) for mask in free_masks],
            _RINGS_SCHEMA,
        )
        chains = map_from_arrays(nested_literal(free_masks, "array<long>"), rings)[
            col("free")
        ]
        key = col("fingerprint").bitwiseAND(bitwise_not("rest")).alias("key")
        bucketed = (
            members.distinct()
            .select("*", inline(chains))
            .select(
                struct("free", "rest", key).alias("bucket"), "prefixes", "fingerprint"
            )
        )
        # A bucket with fewer non-key bits than segments is small regardless of the size limit.
        is_oversized = (col("count") > max_bucket_size) & (
            bit_count("bucket.rest") >= n_segments
        )
        candidate_buckets = bucketed.groupBy("bucket").count().filter(col("count") > 1)
        candidate_buckets = candidate_buckets.select(
            "bucket", is_oversized.alias("crowded")
        )
        bucketed = stage(skew_join(bucketed, candidate_buckets, "bucket"))
        pair_dfs.append(
            _find_pairs_in_buckets(
                bucketed.filter("NOT crowded"), max_distance, n_segments
            )
        )
        members = bucketed.filter("crowded").select(
            "fingerprint", col("bucket.rest").alias("free")
        )
        free_masks = members.select(collect_set("free")).first()[0]
    return reduce(DataFrame.union, pair_dfs).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns each row's `doc_id`, `fingerprint`, `component_id` (the smallest id in its component),
    `kept` and `text_hash`. Documents with the same fingerprint form a single node, so exact
    duplicates add no search cost. Texts with no words are matched like any others, and duplicate
    rows are preserved.

    `kept` marks the document with the smallest id in each component. Null ids sort last, and ties
    are broken by the smallest `text_hash`.
    """
    fingerprints = stage(compute_fingerprints(docs, shingle_words))
    edges = stage(find_similar_fingerprint_pairs(fingerprints, max_distance))
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    components = connected_components(nodes, edges).selectExpr(
        "node AS fingerprint", "group"
    )
    clustered = stage(
        skew_join(fingerprints, components, "fingerprint", "left").withColumn(
            "group", coalesce("group", "fingerprint")
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    representatives = clustered.groupBy("group").agg(F.min(sort_key).alias("first"))
    return skew_join(clustered, representatives, "group").select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("kept"),
        "text_hash",
    )
