"""Tokenize each distinct chunk of a corpus once and join its token ids back by position.

1. Texts are read in *blocks* of bounded size. Each block is dictionary-encoded into its distinct
   chunks and the *slot* (dictionary index) of the chunk at each position in its texts.
2. The chunks are hash-partitioned into *buckets*. The task for a bucket holds that partition of
   the corpus's distinct chunks, and responds to each block's request with the token ids.
3. The responses are shuffled back to their block, whose positions are used to reassemble each
   text's token ids. Blocks are bucketed separately on disk, so the positions are not reshuffled.

A block requests each distinct chunk only once, so frequent words do not become hot keys. Nothing
is broadcast. Each (block, bucket) request is shuffled as one compressed row, since a row per word
would be many times the size of the corpus.
"""

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, monotonically_increasing_id

from linernotes.llm.batches import (
    unflatten_bytes,
    rebatch_by_size,
    flatten_bytes,
    split_batches,
)
from linernotes.llm.chunks import TOKEN_ID_DTYPE, Chunker, ChunkCache, concat_chunk_ids
from linernotes.session import shuffle_partitions
from linernotes.sources.scratch import stage_bucketed

BLOCK_BYTES = 12 << 20
BUCKET_BYTES = 4 << 20

# The bucket count is estimated from a sample: the chunks whose hash is a multiple of this value.
_SAMPLING_INTERVAL = 256
_ENTRY_OVERHEAD_BYTES = 16

_BLOCK_SCHEMA = (
    "doc_ids array<long>, n_chunks binary, positions binary, sizes binary, chunks binary, "
    "gauge array<binary>"
)
_REQUEST_SCHEMA = "block long, bucket int, slots binary, sizes binary, chunks binary"
_RESPONSE_SCHEMA = "block long, slots binary, sizes binary, ids binary"


def _pack_uint32(values: np.ndarray) -> bytes:
    """Compress integers below 2**32 after grouping their bytes by significance (byte shuffle)."""
    return zstandard.compress(
        values.astype(TOKEN_ID_DTYPE).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _unpack_uint32(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return byte_planes.T.ravel().view(TOKEN_ID_DTYPE)


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _pack_chunks(chunks: pa.Array) -> dict[str, bytes]:
    data, offsets = flatten_bytes(chunks)
    return {
        "sizes": _pack_uint32(np.diff(offsets)),
        "chunks": zstandard.compress(data.tobytes()),
    }


def _unpack_chunks(row: dict) -> pa.Array:
    data = np.frombuffer(zstandard.decompress(row["chunks"]), np.uint8)
    return unflatten_bytes(data, _sizes_to_offsets(_unpack_uint32(row["sizes"])))


def _hash_chunks(chunks: pa.Array) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, chunks.to_numpy(zero_copy_only=False)), np.int64)


def _deduplicate_block_chunks(
    chunker: Chunker, texts: pa.RecordBatch
) -> pa.RecordBatch:
    chunks, chunk_offsets = chunker.split(texts["text"])
    chunks = chunks.dictionary_encode()
    distinct_chunks = chunks.dictionary
    slots = chunks.indices.to_numpy()
    # Slots are assigned in order of first occurrence, so a first occurrence need not store its slot.
    is_first = np.diff(np.maximum.accumulate(slots), prepend=np.int32(-1)) > 0
    sample = distinct_chunks.filter(
        pa.array(_hash_chunks(distinct_chunks) % _SAMPLING_INTERVAL == 0)
    ).cast(pa.binary())
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(texts)], texts["doc_id"]),
            "n_chunks": [_pack_uint32(np.diff(chunk_offsets))],
            "positions": [_pack_uint32(np.where(is_first, 0, slots + 1))],
            **{name: [value] for name, value in _pack_chunks(distinct_chunks).items()},
            "gauge": pa.ListArray.from_arrays([0, len(sample)], sample),
        }
    )


def _build_blocks(
    chunker: Chunker, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _deduplicate_block_chunks(chunker, texts)
        for texts in rebatch_by_size(batches, "text", block_bytes)
    )


def _estimate_bucket_count(blocks: DataFrame, bucket_bytes: int) -> int:
    sample = blocks.select(explode("gauge").alias("chunk")).distinct()
    sample_bytes = (
        sample.select(F.sum(length("chunk") + _ENTRY_OVERHEAD_BYTES)).first()[0] or 0
    )
    return sample_bytes * _SAMPLING_INTERVAL // bucket_bytes + 1


def _build_encode_requests(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, ["chunks"]):
        for block in batch.to_pylist():
            chunks = _unpack_chunks(block)
            buckets = _hash_chunks(chunks) * n_buckets >> 32
            slots_by_bucket = np.argsort(buckets, kind="stable")
            target_buckets, starts = np.unique(
                buckets[slots_by_bucket], return_index=True
            )
            if not len(target_buckets):
                continue
            requests = [
                {
                    "slots": _pack_uint32(np.diff(slots, prepend=0)),
                    **_pack_chunks(chunks.take(slots)),
                }
                for slots in np.split(slots_by_bucket, starts[1:])
            ]
            yield (
                pa.RecordBatch.from_pylist(requests)
                .add_column(0, "bucket", pa.array(target_buckets, pa.int32()))
                .add_column(0, "block", pa.repeat(block["block"], len(target_buckets)))
            )


def _process_encode_requests(
    chunker: Chunker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode one bucket's requests, caching its distinct chunks while streaming the requests."""
    cache = ChunkCache(chunker)
    for batch in split_batches(batches, ["chunks"], 1 << 20):
        requested_chunks = [_unpack_chunks(request) for request in batch.to_pylist()]
        data, offsets = flatten_bytes(cache.ids_of(pa.concat_arrays(requested_chunks)))
        chunk_offsets = _sizes_to_offsets([len(chunks) for chunks in requested_chunks])
        offsets_by_request = [
            offsets[start : end + 1] for start, end in pairwise(chunk_offsets)
        ]
        sizes = [_pack_uint32(np.diff(bounds)) for bounds in offsets_by_request]
        ids = [
            _pack_uint32(data[bounds[0] : bounds[-1]].view(TOKEN_ID_DTYPE))
            for bounds in offsets_by_request
        ]
        yield (
            batch.select(["block", "slots"])
            .append_column("sizes", pa.array(sizes))
            .append_column("ids", pa.array(ids))
        )


def _assemble_token_ids(block: pa.Table, responses: pa.Table) -> pa.RecordBatch:
    def unpack_column(column: str) -> list[np.ndarray]:
        """Unpack one array per response, prepending an empty one in case there are no responses."""
        return [
            np.empty(0, TOKEN_ID_DTYPE),
            *map(_unpack_uint32, responses[column].to_pylist()),
        ]

    response_slots = np.concatenate(
        [np.cumsum(deltas) for deltas in unpack_column("slots")]
    )
    sizes = np.concatenate(unpack_column("sizes"))
    ids = np.concatenate(unpack_column("ids"))
    positions = _unpack_uint32(block["positions"][0].as_py())
    is_first = positions == 0
    slots = np.where(is_first, np.cumsum(is_first, dtype=TOKEN_ID_DTYPE), positions) - 1
    ordered_ids = unflatten_bytes(ids, _sizes_to_offsets(sizes)).take(
        np.argsort(response_slots).astype(TOKEN_ID_DTYPE)[slots]
    )
    chunk_offsets = _sizes_to_offsets(_unpack_uint32(block["n_chunks"][0].as_py()))
    return pa.record_batch(
        {
            "doc_id": block["doc_ids"][0].values,
            "ids": concat_chunk_ids(ordered_ids, chunk_offsets),
        }
    )


def encode_by_join(
    texts: DataFrame,
    chunker: Chunker,
    postprocess: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Encode `(doc_id, text)` rows whose text is binary and not null.

    `postprocess` converts a block's `(doc_id, ids)` rows into rows of `schema` within the join
    task. A block holds about `block_bytes` of text and a bucket about `bucket_bytes` of distinct
    chunks. Both limit task memory and never affect the result.
    """
    # Block membership depends on how the input is read, so materialize blocks to keep them stable.
    deduplicated = texts.mapInArrow(
        partial(_build_blocks, chunker, block_bytes), _BLOCK_SCHEMA
    )
    blocks = stage_bucketed(
        deduplicated.withColumn("block", monotonically_increasing_id()), "block"
    )

    def process_requests(
        requests: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _process_encode_requests(chunker, requests)

    responses = (
        blocks.select("block", "sizes", "chunks")
        .mapInArrow(
            partial(
                _build_encode_requests, _estimate_bucket_count(blocks, bucket_bytes)
            ),
            _REQUEST_SCHEMA,
        )
        .repartitionById(shuffle_partitions(texts.sparkSession), "bucket")
        .groupBy("bucket")
        .applyInArrow(process_requests, _RESPONSE_SCHEMA)
    )
    return (
        blocks.select(col("block").alias("number"), "doc_ids", "n_chunks", "positions")
        .groupBy("number")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(
            lambda block, block_responses: postprocess(
                _assemble_token_ids(block, block_responses)
            ),
            schema,
        )
    )
