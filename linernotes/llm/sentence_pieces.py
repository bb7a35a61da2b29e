"""SentencePiece encoding and decoding. Encoding uses a corpus-wide table of distinct words.

No piece crosses a whitespace marker, so each distinct marker-prefixed word is tokenized once, and
its token ids are joined back to every occurrence.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from sentencepiece import SentencePieceProcessor

from linernotes.llm.batches import unflatten_bytes, flatten_bytes, split_batches
from linernotes.llm.chunk_join import encode_by_join
from linernotes.llm.chunks import TOKEN_ID_DTYPE, split_at
from linernotes.llm.columns import text_or_empty

_ENCODED_SCHEMA = "doc_id long, ids binary"
_DECODED_SCHEMA = "doc_id long, ids binary, text string"
_WHITESPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# The serialized `normalizer_spec {add_dummy_prefix: false, remove_extra_whitespaces: false}`.
# Appending it to a model disables both steps, which have already been applied to the chunks.
_KEEP_MARKERS = b"\x1a\x04\x18\x00\x20\x00"


class PieceChunker:
    """Splits normalized text into chunks before each run of whitespace markers.

    If any piece in the model spans such a boundary, each text is kept as a single chunk.
    """

    def __init__(self, model: bytes) -> None:
        self._model = model
        self.processor = SentencePieceProcessor(model_proto=model)
        self._verbatim = SentencePieceProcessor(model_proto=model + _KEEP_MARKERS)
        pieces = self.processor.id_to_piece(list(range(self.processor.piece_size())))
        self._pieces_cross = any(
            map(
                re.compile(f"[^{_WHITESPACE_MARKER}]{_WHITESPACE_MARKER}").search,
                pieces,
            )
        )

    def __reduce__(self) -> tuple:
        return type(self), (self._model,)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalized = [self.processor.normalize(text) for text in texts.to_pylist()]
        data, offsets = flatten_bytes(pa.array(normalized, pa.large_binary()))
        byte0, byte1, byte2 = _WHITESPACE_MARKER.encode()
        is_marker = (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        is_word_start = is_marker & (not self._pieces_cross)
        is_word_start[3:] &= ~is_marker[:-3]
        return split_at(data, offsets, is_word_start)

    def segment(self, chunks: pa.Array) -> pa.Array:
        encoded = self._verbatim.encode(chunks.to_pylist(), num_threads=1)
        ids = pa.array(encoded, pa.large_list(pa.uint32()))
        return unflatten_bytes(
            ids.values.to_numpy().astype(TOKEN_ID_DTYPE),
            ids.offsets.to_numpy() * TOKEN_ID_DTYPE.itemsize,
        )


def _add_bos_eos(chunker: PieceChunker, encoded: pa.RecordBatch) -> pa.Table:
    """Wrap each text's token ids in the BOS and EOS ids, where the model defines them."""
    bos, eos = (
        np.array([token_id] if token_id >= 0 else [], TOKEN_ID_DTYPE).tobytes()
        for token_id in (chunker.processor.bos_id(), chunker.processor.eos_id())
    )
    ids = pc.binary_join_element_wise(bos, encoded["ids"], eos, b"")
    return pa.table({"doc_id": encoded["doc_id"], "ids": ids})


def _decode_batches(
    model: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model)
    for batch in split_batches(batches, ["ids"]):
        id_lists = (
            np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
            for ids in batch["ids"].to_pylist()
        )
        texts = [processor.decode(ids) if ids else "" for ids in id_lists]
        yield batch.append_column("text", pa.array(texts, pa.string()))


def _select_binary_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def encode(docs: DataFrame, model_file: str, **sizes: int) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, matching the SentencePiece library's output.

    The ids are wrapped in the model's BOS and EOS ids, so a null or empty text yields only those.
    Duplicate rows are encoded identically, and texts are never truncated. `sizes` passes
    `block_bytes` and `bucket_bytes` to `encode_by_join`; neither affects the result.
    """
    chunker = PieceChunker(Path(model_file).read_bytes())
    return encode_by_join(
        _select_binary_texts(docs),
        chunker,
        partial(_add_bos_eos, chunker),
        _ENCODED_SCHEMA,
        **sizes,
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Return each row's `doc_id`, `ids` and decoded `text`. Null `ids` are treated as empty."""
    ids_df = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return ids_df.mapInArrow(
        partial(_decode_batches, Path(model_file).read_bytes()), _DECODED_SCHEMA
    )


def round_trip(docs: DataFrame, model_file: str, **sizes: int) -> DataFrame:
    """Encode and then decode `docs`, using one Python worker per task instead of two."""
    model = Path(model_file).read_bytes()
    chunker = PieceChunker(model)

    def wrap_and_decode(encoded: pa.RecordBatch) -> pa.Table:
        return pa.Table.from_batches(
            _decode_batches(model, _add_bos_eos(chunker, encoded).to_batches())
        )

    return encode_by_join(
        _select_binary_texts(docs), chunker, wrap_and_decode, _DECODED_SCHEMA, **sizes
    )
