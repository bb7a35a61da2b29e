import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linernotes.llm import chunk_join, chunks, sentence_pieces
from linernotes.llm.byte_pairs import BytePairChunker, encode_columns
from linernotes.llm.chunks import TOKEN_ID_DTYPE, ChunkCache
from tests.llm.corpus import (
    BPE_MODEL_PATH,
    EDGE_CASE_TEXTS,
    SENTENCEPIECE_MODEL_PATH,
    make_documents_df,
    assign_shuffled_ids,
    random_text,
)

SENTENCEPIECE_TOKENIZER = SentencePieceProcessor(model_file=SENTENCEPIECE_MODEL_PATH)
BPE_TOKENIZER = Tokenizer.from_file(BPE_MODEL_PATH)
SENTENCEPIECE_CHUNKER = sentence_pieces.PieceChunker(
    Path(SENTENCEPIECE_MODEL_PATH).read_bytes()
)
BPE_CHUNKER = BytePairChunker(Path(BPE_MODEL_PATH).read_text(encoding="utf-8"))

FRAGMENTS = st.sampled_from(
    [*" \n\t▁\xa0\u2003'.,!?7é", "  ", "'s", "the", "<|endoftext|>"]
)
TEXT_LISTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1
)


def id_list(buffer):
    return np.frombuffer(buffer, TOKEN_ID_DTYPE).tolist()


def encode_with_chunk_table(chunk_cache, texts):
    encoded = chunk_cache.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return list(map(id_list, encoded.to_pylist()))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(TEXT_LISTS)
def test_chunked_encoding_matches_full_text_encoding(texts):
    assert encode_with_chunk_table(
        ChunkCache(SENTENCEPIECE_CHUNKER), texts
    ) == SENTENCEPIECE_TOKENIZER.encode(texts)
    assert encode_with_chunk_table(ChunkCache(BPE_CHUNKER), texts) == [
        BPE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("room, n_segmented", [(1 << 20, 3), (0, 4)])
def test_chunk_is_segmented_once_while_cache_has_capacity(
    monkeypatch, room, n_segmented
):
    segmented = []
    segment = SENTENCEPIECE_CHUNKER.segment
    monkeypatch.setattr(chunks, "_TASK_TABLE_BYTES", room)
    monkeypatch.setattr(
        SENTENCEPIECE_CHUNKER,
        "segment",
        lambda batch: segmented.extend(batch) or segment(batch),
    )
    chunk_cache = ChunkCache(SENTENCEPIECE_CHUNKER)
    for texts in (["one two one", "two"], ["two three"]):
        assert encode_with_chunk_table(
            chunk_cache, texts
        ) == SENTENCEPIECE_TOKENIZER.encode(texts)
    assert len(segmented) == n_segmented


def test_each_distinct_word_in_corpus_is_segmented_once(monkeypatch):
    rng = random.Random(2)
    segmented = []
    segment = SENTENCEPIECE_CHUNKER.segment
    monkeypatch.setattr(
        SENTENCEPIECE_CHUNKER,
        "segment",
        lambda batch: segmented.extend(batch) or segment(batch),
    )
    texts = [f"{random_text(rng, 200)}{' hot' * 100}" for _ in range(12)]
    documents = pa.record_batch(
        {"doc_id": range(12), "text": [text.encode() for text in texts]}
    )
    blocks = [
        block.append_column("block", pa.array([block_id]))
        for block_id, block in enumerate(
            chunk_join._build_blocks(SENTENCEPIECE_CHUNKER, 4000, [documents])
        )
    ]
    requests = pa.Table.from_batches(chunk_join._build_encode_requests(5, blocks))
    requested_chunks = [
        c.as_py()
        for row in requests.to_pylist()
        for c in chunk_join._unpack_chunks(row)
    ]
    assert requested_chunks.count("▁hot".encode()) == len(blocks) == 4
    for bucket in range(5):
        single_row_batches = requests.filter(pc.field("bucket") == bucket).to_batches(1)
        assert (
            sum(
                map(
                    len,
                    chunk_join._process_encode_requests(
                        SENTENCEPIECE_CHUNKER, single_row_batches
                    ),
                )
            )
            == 4
        )
    words = {f"▁{word}".encode() for text in texts for word in text.split()}
    assert sorted(chunk.as_py() for chunk in segmented) == sorted(words)


def test_encodes_blocks_without_words(spark):
    encoded_df = sentence_pieces.encode(
        make_documents_df(spark, [(1, None), (None, "")]), SENTENCEPIECE_MODEL_PATH
    )
    assert {row.doc_id: id_list(row.ids) for row in encoded_df.collect()} == {
        1: [1, 2],
        None: [1, 2],
    }


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 100, "bucket_bytes": 20_000}])
def test_encode_and_decode_match_sentencepiece(spark, sizes):
    rng = random.Random(1)
    rows = assign_shuffled_ids(
        [*EDGE_CASE_TEXTS, *(random_text(rng, n) for n in (5, 50, 500, 800_000))]
    )
    rows += [(None, "no id"), rows[5]]
    encoded_df = sentence_pieces.encode(
        make_documents_df(spark, rows), SENTENCEPIECE_MODEL_PATH, **sizes
    )
    result = sentence_pieces.decode(encoded_df, SENTENCEPIECE_MODEL_PATH).collect()
    assert len(result) == len(rows)
    assert (
        sentence_pieces.round_trip(
            make_documents_df(spark, rows[5:6]), SENTENCEPIECE_MODEL_PATH
        ).first()
        in result
    )
    for row in result:
        expected_ids = SENTENCEPIECE_TOKENIZER.encode(
            dict(rows)[row.doc_id] or "", add_bos=True, add_eos=True
        )
        assert id_list(row.ids) == expected_ids
        assert row.text == SENTENCEPIECE_TOKENIZER.decode(expected_ids)


def test_null_ids_decode_to_empty_text(spark):
    encoded_df = spark.sql("SELECT 1 AS doc_id, CAST(NULL AS binary) AS ids")
    assert (
        sentence_pieces.decode(encoded_df, SENTENCEPIECE_MODEL_PATH).first().text == ""
    )


def test_rejects_tokenizer_that_normalizes_text(spark):
    lowercasing_model_path = BPE_MODEL_PATH.replace("byte_bpe_50k", "word_bpe_49k")
    with pytest.raises(ValueError, match="byte-level"):
        encode_columns(make_documents_df(spark, []), ["text"], lowercasing_model_path)
