"""Exact deduplication with an extendible hash index on shared storage, using only Spark SQL.

A text's key is a prefix of its SHA-256. The directory maps the leading bits of a key to a bucket
(a key range) and doubles until no bucket overflows. Texts are deduplicated map-side before the
shuffle, then compared byte for byte within each bucket. Hash collisions are resolved by chaining,
with `link` as the position in the chain, so results never depend on hash equality alone.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    octet_length,
    row_number,
    sha2,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

from linernotes.llm.columns import text_or_empty
from linernotes.operators.joins import skew_join
from linernotes.sources.scratch import scratch_path, stage
from linernotes.sources.store import Table

_ENTRY_OVERHEAD_BYTES = 64
# A bucket fits at least this many entries regardless of text size, keeping the directory small.
_MIN_BUCKET_ENTRIES = 8
# Broadcast directories up to this depth (about a million slots). Deeper ones use a shuffle join.
_MAX_BROADCAST_DEPTH = 20


class HashIndex:
    """An index of the distinct texts seen so far, persisted at `location`.

    `entries` is an append-only table of `(key, link, n_bytes, text)` rows in key order. `directory`
    maps each `slot` to its local `depth`, the number of key bits that define its bucket. `key_bits`
    must not change during the lifetime of an index.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        bucket_bytes: int = 4 << 20,
        key_bits: int = 60,
    ) -> None:
        if not 1 <= key_bits <= 60:
            raise ValueError("key_bits must be from 1 to 60")
        self.entries = Table(spark, f"{location}/entries")
        self.directory = Table(spark, f"{location}/directory")
        self._spark = spark
        self._bucket_bytes = bucket_bytes
        self._key_bits = key_bits

    def add(self, docs: DataFrame) -> DataFrame:
        """Insert texts that are not already in the index. This operation is idempotent.

        Returns each row's `doc_id` and `text_sha256` with the `key` and `link` of its entry.
        """
        keyed_docs = (
            docs.select("doc_id", text_or_empty().alias("text"))
            .withColumn("text_sha256", sha2("text", 256))
            .withColumn("key", self._key(col("text_sha256")))
            .withColumn("n_bytes", octet_length("text"))
        )
        doc_keys = stage(keyed_docs.drop("text"))
        sizes = doc_keys.select("key", "n_bytes")
        candidates = keyed_docs.select(
            "key", lit(None).cast("int").alias("link"), "text"
        )
        if self.entries.exists():
            existing_entries = self.entries.read()
            matching_entries = skew_join(
                existing_entries, doc_keys.select("key").distinct(), "key", "left_semi"
            )
            sizes = sizes.union(existing_entries.select(sizes.columns))
            candidates = candidates.union(matching_entries.select(candidates.columns))
        depth = self._grow_directory(sizes)
        self.entries.append(self._new_entries(self._with_bucket(candidates, depth)))
        return self._with_link(doc_keys, keyed_docs)

    def _key(self, digest: Column) -> Column:
        hash_prefix = conv(substring(digest, 1, 15), 16, 10).cast("long")
        return shiftright(hash_prefix, 60 - self._key_bits)

    def _slot(self, depth: int) -> Column:
        return shiftright("key", self._key_bits - depth).alias("slot")

    def _grow_directory(self, sizes: DataFrame) -> int:
        """Double the directory until the keys in `sizes` fit their buckets, and return its depth."""
        max_key_load = max(1, self._bucket_bytes // _MIN_BUCKET_ENTRIES)
        load = least(
            F.max("n_bytes").cast("long") + _ENTRY_OVERHEAD_BYTES, lit(max_key_load)
        )
        key_loads = stage(sizes.groupBy("key").agg(load.alias("load")))
        if self.directory.exists():
            directory = self.directory.read()
            depth = directory.select(F.max("depth")).first()[0]
        else:
            n_full_buckets = (
                key_loads.select(F.sum("load")).first()[0] or 0
            ) // self._bucket_bytes
            depth = min(n_full_buckets.bit_length(), self._key_bits)
            directory = (
                self._spark.range(1 << depth)
                .toDF("slot")
                .withColumn("depth", lit(depth))
            )

        # Split a bucket when the total load of its slots exceeds its capacity. The directory
        # doubles only when a bucket being split has a single slot.
        while True:
            slot_loads = key_loads.groupBy(self._slot(depth)).agg(
                F.sum("load").alias("load")
            )
            bucket_window = Window.partitionBy(self._bucket(depth))
            needs_split = (F.sum("load").over(bucket_window) > self._bucket_bytes) & (
                col("depth") < self._key_bits
            )
            flagged_slots = directory.join(slot_loads, "slot", "left").withColumn(
                "splits", needs_split
            )
            max_split_depth = (
                flagged_slots.filter("splits").select(F.max("depth")).first()[0]
            )
            if max_split_depth is None:
                self.directory.replace(directory)
                return depth
            slot = col("slot")
            if max_split_depth == depth:
                slot = explode(array(2 * slot, 2 * slot + 1))
                depth = depth + 1
            new_depth = col("depth") + when(col("splits"), 1).otherwise(0)
            directory = stage(
                flagged_slots.select(slot.alias("slot"), new_depth.alias("depth"))
            )

    @staticmethod
    def _bucket(directory_depth: int) -> Column:
        """Return a slot's bucket id, which is the first slot that points to that bucket."""
        n_slots = expr(f"shiftleft(1L, {directory_depth} - depth)")
        return col("slot") - col("slot") % n_slots

    def _with_bucket(self, df: DataFrame, depth: int) -> DataFrame:
        buckets = self.directory.read().select(
            "slot", self._bucket(depth).alias("bucket")
        )
        df = df.select("*", self._slot(depth))
        if depth <= _MAX_BROADCAST_DEPTH:
            return df.join(broadcast(buckets), "slot", "left")
        return skew_join(df, buckets, "slot", "left")

    def _new_entries(self, candidates: DataFrame) -> DataFrame:
        """Return entries for each bucket's new texts, chained after existing entries by key."""
        text, link = col("text"), col("link")
        bucket_texts = candidates.groupBy("bucket").agg(
            collect_set(when(link.isNull(), text)).alias("arrived"),
            collect_list(when(link.isNotNull(), struct(link, text))).alias("stored"),
        )
        new_entries = transform(
            array_except("arrived", "stored.text"),
            lambda new_text: struct(
                lit(None).cast("int").alias("link"), new_text.alias("text")
            ),
        )
        chain_window = Window.partitionBy("bucket", "key").orderBy(
            link.asc_nulls_last(), text
        )
        return (
            bucket_texts.select("bucket", inline(concat("stored", new_entries)))
            .withColumn("key", self._key(sha2(text, 256)))
            .withColumn("place", row_number().over(chain_window) - 1)
            .filter(link.isNull())
            .selectExpr("key", "place AS link", "octet_length(text) AS n_bytes", "text")
        )

    def _with_link(self, doc_keys: DataFrame, keyed_docs: DataFrame) -> DataFrame:
        """Add `link`, rereading texts only for colliding keys, as all others have a single text."""
        columns = ["doc_id", "text_sha256", "key", "link"]
        entries = self.entries.read()
        colliding_keys = entries.filter(col("link") == 1).select("key")
        doc_keys = doc_keys.withColumn("link", lit(0)).select(columns)
        if colliding_keys.isEmpty():
            return doc_keys
        colliding_keys = stage(colliding_keys)
        colliding_docs, colliding_entries = (
            skew_join(df, colliding_keys, "key", "left_semi")
            for df in (keyed_docs, entries)
        )
        resolved_docs = stage(
            skew_join(colliding_docs, colliding_entries, ["key", "text"]).select(
                columns
            )
        )
        return skew_join(doc_keys, colliding_keys, "key", "left_anti").unionByName(
            resolved_docs
        )


def exact_duplicates(docs: DataFrame, index: HashIndex | None = None) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Among documents with byte-identical text, the one with the largest id is kept; a null id is kept
    only if it has no duplicates. Rows with the same id and text count as one document. Texts are
    added to `index` if given, and otherwise to a new index in scratch space.
    """
    spark = docs.sparkSession
    index = index or HashIndex(spark, scratch_path(spark, "index"))
    doc_keys = index.add(docs).distinct()
    groups = doc_keys.groupBy("key", "link").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return skew_join(doc_keys, groups, ["key", "link"]).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )
