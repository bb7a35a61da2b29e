"""An exact Jaccard set-similarity join that compares only sets sharing rare tokens.

The tokens of each set are sorted by ascending frequency. To meet the threshold, a set can have only
a limited number of tokens that the other lacks (`spare`), so their first shared token lies within a
short prefix of both (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Each set is assigned to
one bucket per prefix token. The same argument holds for each subsequent shared token, so an
oversized bucket is split by the next token as long as that reduces the cost. Sets in the same
bucket are filtered by fingerprint before being compared in full. There are no false negatives.

Small buckets of short sets generate their candidate pairs with a self-join. All other buckets are
shuffled in tiles, whose fingerprints and bitmaps are compared with vectorized operations. This is
far cheaper than generating the rows of another split.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from linernotes.functions.bitmaps import BitmapFilter, bitmaps_of
from linernotes.functions.fingerprints import fingerprint, overlap_upper_bound
from linernotes.functions.lists import collect_in_order
from linernotes.functions.numbers import ceil_div
from linernotes.functions.text import trigrams
from linernotes.operators.joins import skew_join, tiled_join
from linernotes.operators.sizing import (
    estimate_partition_count,
    scaled_shuffle_partitions,
)
from linernotes.sources.scratch import drop_staged, stage

LEFT, BOTH, RIGHT = -1, 0, 1

# The columns that represent a set in a bucket, and their approximate size in bytes.
_SET_COLUMNS = ("id", "side", "size", "print", "bitmap")
_SET_BYTES = 128

# Fingerprints are not selective for sets longer than this, so those need the bitmap filter.
_MAX_FINGERPRINT_TOKENS = 64


class SimilarityJoin:
    """Finds pairs of sets with at least `min_shared` shared tokens and `threshold` similarity.

    A bucket is small if it has at most `pairs_per_row` pairs per row that a split would generate,
    and oversized if that ratio exceeds `split_above`. A tile holds about `tile_sets` sets. A set
    larger than `max_listed` is never collected into one row. These four only affect performance.
    """

    def __init__(
        self,
        threshold: float,
        min_shared: int = 1,
        pairs_per_row: int = 2,
        max_listed: int = 20_000,
        split_above: int = 8_000,
        tile_sets: int = 32_768,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        # Use integer arithmetic so that rounding cannot drop a pair exactly at the threshold.
        self._threshold = Fraction(threshold).limit_denominator()
        self._min_shared = min_shared
        self._pairs_per_row = pairs_per_row
        self._max_listed = max_listed
        self._split_above = split_above
        self._tile_sets = tile_sets

    def pairs(self, members: DataFrame) -> DataFrame:
        """Return the similar pairs as `(left_id, right_id, n_shared, similarity)`.

        `members` holds distinct `(id, side, token)` rows. For a self-join, every set has side
        `BOTH` and each pair is returned once, with the smaller ID on the left. Otherwise, every set
        is `LEFT` or `RIGHT` and is matched only against the other side.
        """
        members = stage(members.withColumn("token", xxhash64("token")))
        with scaled_shuffle_partitions(members):
            overlaps = self._overlaps(members)
        n_shared = col("n_shared")
        union_size = col("left_size") + col("right_size") - n_shared
        return overlaps.filter(self._suffices(n_shared)).select(
            "left_id",
            "right_id",
            "n_shared",
            (n_shared / union_size).alias("similarity"),
        )

    def _overlaps(self, members: DataFrame) -> DataFrame:
        sizes = members.groupBy("id").agg(count("*").alias("size"))
        large_sets = stage(
            sizes.filter(col("size") > int(self._max_listed * self._threshold))
        )
        if large_sets.isEmpty():
            return self._listed_overlaps(members)
        oversized_sets = large_sets.filter(col("size") > self._max_listed)
        overlaps = self._listed_overlaps(
            skew_join(members, oversized_sets, "id", "left_anti")
        )
        return overlaps.unionByName(
            self._huge_overlaps(skew_join(members, large_sets, "id"))
        )

    def _suffices(self, n_shared: Column) -> Column:
        union_size = col("left_size") + col("right_size") - n_shared
        is_similar = (
            n_shared * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )
        return is_similar & (n_shared >= self._min_shared)

    def _huge_overlaps(self, members: DataFrame) -> DataFrame:
        """Count shared tokens by self-joining the few sets that could match an oversized set."""
        matches = _tiled_self_join(stage(members), "token")
        return (
            matches.filter(greatest("left_size", "right_size") > self._max_listed)
            .filter(self._suffices(least("left_size", "right_size")))
            .groupBy("left_id", "right_id", "left_size", "right_size")
            .agg(count("*").alias("n_shared"))
        )

    def _listed_overlaps(self, members: DataFrame) -> DataFrame:
        frequencies = stage(members.groupBy("token").agg(count("*").alias("frequency")))
        sets = stage(
            skew_join(members, frequencies, "token")
            .repartition("id")
            .groupBy("id", "side")
            .agg(
                count("*").alias("size"),
                fingerprint("token").alias("print"),
                collect_in_order("token", "frequency").alias("tokens"),
            )
            .filter(col("size") >= self._min_shared)
            .withColumn("bitmap", arrow_udf(bitmaps_of, "binary")("tokens"))
        )
        min_overlap = greatest(
            ceil_div(
                col("size") * self._threshold.numerator, self._threshold.denominator
            ),
            lit(self._min_shared),
        )
        root_bucket = sets.withColumns(
            {
                "bucket": lit(0).cast("bigint"),
                "position": lit(-1),
                "spare": (col("size") - min_overlap).cast("int"),
                "shareable": col("size"),
            }
        )
        bucketed = self._split_crowded(_by_next_token(root_bucket), sets)
        candidates = stage(self._candidates(bucketed))
        for side in ("left", "right"):
            token_lists = sets.select("id", "size", "tokens")
            candidates = skew_join(
                candidates, _prefix_columns(token_lists, side), f"{side}_id"
            )
        n_shared = size(array_intersect("left_tokens", "right_tokens")).cast("bigint")
        return candidates.withColumn("n_shared", n_shared).drop(
            "left_tokens", "right_tokens"
        )

    def _candidates(self, bucketed: DataFrame) -> DataFrame:
        """Return distinct `(left_id, right_id)` pairs that share a bucket and pass the filters."""
        is_large = col("n_pairs") > col("n_finer_rows") * self._pairs_per_row
        is_large |= (col("n_long") > 1) & (col("n_pairs") > 0)
        n_tiles = ceil_div(col("n_sets"), self._tile_sets).alias("n_tiles")
        large_buckets = stage(
            _estimate_bucket_costs(bucketed)
            .filter(is_large)
            .select("bucket", "n_sets", n_tiles)
        )
        # A set is replicated for each of the other tiles in its bucket, so growth is superlinear.
        n_copies = col("n_sets") * greatest(col("n_tiles") - 1, lit(1))
        n_partitions = estimate_partition_count(large_buckets, n_copies * _SET_BYTES)
        tile_counts = large_buckets.drop("n_sets")
        bucketed = skew_join(
            bucketed.select("bucket", *_SET_COLUMNS, "shareable"),
            tile_counts,
            "bucket",
            "left",
        )
        is_small = col("n_tiles").isNull()
        max_overlap = overlap_upper_bound(
            "left_size", "left_print", "right_size", "right_print"
        )
        return (
            _tiled_self_join(
                stage(bucketed.filter(is_small).drop("bitmap", "n_tiles")), "bucket"
            )
            .filter(
                self._suffices(least(max_overlap, "left_shareable", "right_shareable"))
            )
            .select("left_id", "right_id")
            .union(
                _find_tiled_candidates(
                    bucketed.filter(~is_small), self._threshold, n_partitions
                )
            )
            .distinct()
        )

    def _split_crowded(self, bucketed: DataFrame, sets: DataFrame) -> DataFrame:
        """Repeatedly split oversized buckets, as long as a split at least halves the pair count."""
        is_oversized = col("n_pairs") > col("n_finer_rows") * self._split_above
        finalized, staged = [], []
        while True:
            oversized = stage(_estimate_bucket_costs(bucketed).filter(is_oversized))
            if oversized.isEmpty():
                return reduce(DataFrame.unionByName, finalized, bucketed)
            rows_to_split = skew_join(
                bucketed, oversized.select("bucket"), "bucket", "left_semi"
            )
            sub_buckets = stage(
                _by_next_token(
                    skew_join(rows_to_split, sets.select("id", "tokens"), "id")
                )
            )
            split_costs = (
                _estimate_bucket_costs(sub_buckets)
                .groupBy("parent")
                .sum("n_pairs")
                .toDF("bucket", "after")
            )
            halved = oversized.join(split_costs, "bucket").filter(
                col("after") * 2 <= col("n_pairs")
            )
            split_ids = stage(halved.select("bucket"))
            finalized.append(
                stage(skew_join(bucketed, split_ids, "bucket", "left_anti"))
            )
            drop_staged(*staged, oversized)
            bucketed = stage(
                skew_join(sub_buckets, split_ids.toDF("parent"), "parent", "left_semi")
            )
            staged = [bucketed]
            drop_staged(sub_buckets, split_ids)


def _find_tiled_candidates(
    bucketed: DataFrame, threshold: Fraction, n_partitions: int
) -> DataFrame:
    """Hash each bucket into `n_tiles` tiles and apply the bitmap filter to each pair of tiles."""

    def filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = [("size", "ascending"), ("shareable", "ascending")]
        sets = pa.Table.from_batches(batches).sort_by(order)
        sides = sets["side"].to_numpy()
        bitmap_filter = BitmapFilter(sets, threshold)
        set_keys = sets.select(["side", "id"]).to_struct_array().combine_chunks()
        for side in np.unique(sides):
            side_idx = np.flatnonzero(sides == side)
            opposite_idx = np.flatnonzero(sides == -side)
            for a, b in bitmap_filter.possible_pairs(side_idx, opposite_idx):
                yield pa.record_batch({"a": set_keys.take(a), "b": set_keys.take(b)})

    n_tiles = col("n_tiles")
    tile_offsets = sequence(lit(1), greatest(n_tiles - 1, lit(1)))
    tile = pmod(xxhash64("id"), n_tiles)
    other_tile = (tile + col("step")) % n_tiles
    group_keys = ["bucket", "low_tile", "high_tile"]
    set_key = struct("side", "id")
    return (
        bucketed.withColumn("step", explode(tile_offsets))
        .withColumns(
            {
                "low_tile": least(tile, other_tile),
                "high_tile": greatest(tile, other_tile),
            }
        )
        .select(*group_keys, *_SET_COLUMNS, "shareable")
        .repartition(n_partitions, *group_keys)
        .groupBy(group_keys)
        .applyInArrow(
            filter_pairs, bucketed.select(set_key.alias("a"), set_key.alias("b")).schema
        )
        .select(least("a", "b")["id"], greatest("a", "b")["id"])
        .toDF("left_id", "right_id")
    )


def _by_next_token(bucketed: DataFrame) -> DataFrame:
    """Assign each set to one sub-bucket per token that could be the next shared with a match."""
    skipped = col("skipped")
    position = col("position") + 1 + skipped
    # Sets with no tokens left get a null token, which puts them in the same sub-bucket.
    return bucketed.withColumn("skipped", explode(sequence(lit(0), "spare"))).select(
        xxhash64("bucket", get("tokens", position)).alias("bucket"),
        col("bucket").alias("parent"),
        *_SET_COLUMNS,
        position.alias("position"),
        (col("spare") - skipped).alias("spare"),
        (col("shareable") - skipped).alias("shareable"),
    )


def _estimate_bucket_costs(bucketed: DataFrame) -> DataFrame:
    n_left = count_if(col("side") != RIGHT)
    n_right = count_if(col("side") != LEFT)
    return bucketed.groupBy("parent", "bucket").agg(
        (n_left.cast("double") * n_right).alias("n_pairs"),
        F.sum(col("spare") + 1).alias("n_finer_rows"),
        count("*").alias("n_sets"),
        count_if(col("size") > _MAX_FINGERPRINT_TOKENS).alias("n_long"),
    )


def _prefix_columns(df: DataFrame, prefix: str, *exclude: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude else f"{prefix}_{name}" for name in df.columns)
    )


def _tiled_self_join(df: DataFrame, on: str) -> DataFrame:
    left = _prefix_columns(df.filter(col("side") != RIGHT), "left", on)
    right = _prefix_columns(df.filter(col("side") != LEFT), "right", on)
    is_canonical_pair = (col("left_side") == LEFT) | (col("left_id") < col("right_id"))
    return tiled_join(left, right, on).filter(is_canonical_pair)


def find_similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Find similar pairs `(left_text, right_text, similarity)` among distinct `(text, side)` rows.

    Uses the Jaccard similarity of the texts' trigram sets. See `SimilarityJoin.pairs` for `side`.
    """
    texts = stage(texts.withColumn("id", monotonically_increasing_id()))
    members = texts.select("id", "side", explode(trigrams("text")).alias("token"))
    pairs = SimilarityJoin(threshold).pairs(members)
    for side in ("left", "right"):
        pairs = skew_join(
            pairs, _prefix_columns(texts.select("id", "text"), side), f"{side}_id"
        )
    return pairs.select("left_text", "right_text", "similarity")
