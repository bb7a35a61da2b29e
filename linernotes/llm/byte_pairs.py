"""Encode text with a byte-level BPE tokenizer from the `tokenizers` library."""

import json
import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from linernotes.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    slice_by_size,
    split_batches,
)
from linernotes.llm.chunks import TOKEN_ID_DTYPE, ChunkCache, split_at
from linernotes.llm.columns import text_or_empty

_SPACE = 0x20
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_NON_SPACE_START = (np.arange(256) > _SPACE) & ~np.isin(
    np.arange(256), _MULTIBYTE_SPACE_LEAD_BYTES
)
_PUNCTUATION = ".,!?\n"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))

# The library is fastest on inputs of about this size.
_BYTES_PER_CALL = 2048


def _validate_tokenizer(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    tokens_can_span_chunks = any(
        set(token["content"]) & {" ", *_PUNCTUATION}
        or token["lstrip"]
        or token["rstrip"]
        for token in config["added_tokens"]
    )
    modifies_input = any(
        config[step] for step in ("normalizer", "truncation", "padding")
    )
    if (
        not is_plain_byte_level
        or not pre_tokenizer.get("use_regex", True)
        or tokens_can_span_chunks
        or modifies_input
    ):
        raise ValueError(
            "expected a byte-level tokenizer that splits unaltered text into words"
        )


class BytePairChunker:
    """Splits text into chunks at boundaries where the tokenizer always splits.

    Splits occur before a space followed by a visible character, and between a letter and punctuation.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    @staticmethod
    def _starts_word(data: np.ndarray) -> np.ndarray:
        return np.append((data[:-1] == _SPACE) & _IS_NON_SPACE_START[data[1:]], False)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_chunk_start = self._starts_word(data)
        before_punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
        is_chunk_start[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = (
            True
        )
        return split_at(data, offsets, is_chunk_start)

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Encode multiple chunks per call, then split the ids by chunk using token byte lengths."""
        data, offsets = flatten_bytes(chunks)
        sizes = np.diff(offsets)
        is_input_start = ~self._starts_word(data)[offsets[:-1]] | (sizes < 2)
        is_input_start[
            [chunk_slice.start for chunk_slice in slice_by_size(sizes, _BYTES_PER_CALL)]
        ] = True
        inputs = unflatten_bytes(data, offsets[np.append(is_input_start, True)]).cast(
            pa.large_string()
        )
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in inputs.to_pylist()
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return unflatten_bytes(ids, token_offsets * TOKEN_ID_DTYPE.itemsize)


def _encode_batches(
    tokenizer_json: str, columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Each task has one core, so the library's thread pool only adds overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    cache = ChunkCache(BytePairChunker(tokenizer_json))
    for batch in split_batches(batches, columns):
        keys = {key: batch[key] for key in batch.column_names if key not in columns}
        yield pa.record_batch(
            keys | {column: cache.encode(batch[column]) for column in columns}
        )
        pa.default_memory_pool().release_unused()
    # The worker outlives the task, so release the cache's memory for later stages.
    del cache
    pa.default_memory_pool().release_unused()


def encode_columns(
    df: DataFrame,
    columns: Sequence[str],
    tokenizer_file: str,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `keys` cast to bigint and `columns` encoded as token ids, adding no special tokens."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_tokenizer(json.loads(tokenizer_json))
    text_columns = [
        make_valid_utf8(text_or_empty(column)).alias(column) for column in columns
    ]
    schema = ", ".join(
        [f"{key} long" for key in keys] + [f"{name} binary" for name in columns]
    )
    return df.select(
        *(col(key).cast("long") for key in keys), *text_columns
    ).mapInArrow(partial(_encode_batches, tokenizer_json, columns), schema)
