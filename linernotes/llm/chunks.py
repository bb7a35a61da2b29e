"""Tokenize text using a cache of distinct chunks.

When tokens cannot cross word boundaries, a text's token ids are the concatenation of its words'
ids, and a corpus has far fewer distinct words than total words. Ids are stored as one binary value
per text, made of little-endian unsigned 32-bit integers, which is also the format trainers read.
"""

from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linernotes.llm.batches import unflatten_bytes, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

_TASK_TABLE_BYTES = 32 << 20


class Chunker(Protocol):
    """A tokenizer with separate split and encode steps, so chunks can be deduplicated in between."""

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all chunks in order and the offsets that delimit each text's chunks."""

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk."""


def split_at(
    data: np.ndarray, offsets: np.ndarray, is_chunk_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Implement `Chunker.split` for flattened texts, given a mask of bytes that start a chunk."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(is_chunk_start)] = is_chunk_start
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def concat_chunk_ids(ids: pa.Array, chunk_offsets: np.ndarray) -> pa.Array:
    """Concatenate the chunk token ids of each text, using the offsets from `Chunker.split`."""
    data, offsets = flatten_bytes(ids)
    return unflatten_bytes(data, offsets[chunk_offsets]).cast(pa.binary())


class ChunkCache:
    """A per-task cache of token ids by chunk. New chunks are added only while they fit."""

    def __init__(self, chunker: Chunker) -> None:
        self._chunker = chunker
        self._chunks = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        chunks, chunk_offsets = self._chunker.split(texts)
        return concat_chunk_ids(self.ids_of(chunks), chunk_offsets)

    def ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk, tokenizing only cache misses."""
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary
        # Build the hash table on the batch, since it has fewer chunks than the cache.
        batch_indices = pc.index_in(self._chunks, value_set=distinct_chunks)
        cache_indices = np.full(len(distinct_chunks), -1, np.int32)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        is_new = cache_indices < 0
        new_chunks = distinct_chunks.filter(pa.array(is_new))
        cache_indices[is_new] = len(self._chunks) + np.arange(len(new_chunks))
        ids = (
            pa.concat_arrays([self._ids, self._chunker.segment(new_chunks)])
            if len(new_chunks)
            else self._ids
        )
        if self._chunks.nbytes + new_chunks.nbytes + ids.nbytes <= _TASK_TABLE_BYTES:
            self._chunks, self._ids = pa.concat_arrays([self._chunks, new_chunks]), ids
        return ids.take(cache_indices[dict_encoded.indices.to_numpy()])
