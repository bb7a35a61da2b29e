"""Pack examples into training sequences using vector bin packing.

A sequence has three capacities: tokens, segments and loss tokens (those included in the loss).
Spark partitions the examples into pools of bounded size. Each pool fills one sequence at a time,
greedily choosing the example whose demand has the largest dot product with the remaining capacity.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import count
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linernotes.llm.batches import unflatten_bytes, flatten_bytes
from linernotes.llm.byte_pairs import encode_columns
from linernotes.llm.chunks import TOKEN_ID_DTYPE
from linernotes.llm.columns import text_or_empty
from linernotes.llm.shared_ids import number_duplicates
from linernotes.session import shuffle_partitions

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "loss_tokens long, ids binary, loss_mask binary"
)
# Per-row overhead added to the text size when sizing pools. This also bounds the rows per pool.
_ROW_BYTES = 512


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("all limits must be positive")


class _SpanPool:
    """A pool of token spans to be packed, each small enough to fit in an empty sequence."""

    def __init__(
        self, bounds: np.ndarray, loss_mask: np.ndarray, capacity: np.ndarray
    ) -> None:
        self.loss_before = np.concatenate([[0], np.cumsum(loss_mask, dtype=np.int64)])
        self._capacity = capacity
        span_bounds = [0]
        for end in bounds[1:].tolist():
            while span_bounds[-1] < end:
                span_bounds.append(min(end, self._reach(span_bounds[-1], capacity)))
        self._starts = span_bounds[:-1]
        ones = np.ones(len(self._starts))
        self._demand = np.stack(
            [np.diff(span_bounds), ones, np.diff(self.loss_before[span_bounds])]
        )

    def _reach(self, start: int, free: np.ndarray) -> int:
        """Return the end offset of the longest span from `start` that fits the `free` capacity."""
        loss_limit = self.loss_before[start] + int(free[2])
        return min(
            start + int(free[0]),
            int(self.loss_before.searchsorted(loss_limit, "right")) - 1,
        )

    def placements(self, max_padding: int) -> Iterator[tuple[int, int, int]]:
        """Yield each piece's start in the pool, sequence index and offset in that sequence."""
        demand, capacity = self._demand, self._capacity
        # Normalize demand and free space by capacity, giving scarcer resources more weight.
        weights = demand.sum(axis=1) / capacity**3
        pending = np.ones(demand.shape[1], bool)
        for sequence in count():
            free = capacity.copy()
            while free[0] and free[1]:
                if not pending.any():
                    return
                scores = (weights * free) @ demand * pending
                feasible_scores = scores * (
                    (demand[0] <= free[0]) & (demand[2] <= free[2])
                )
                span = feasible_scores.argmax()
                start = self._starts[span]
                if feasible_scores[span]:
                    allocated, pending[span] = demand[:, span], False
                else:
                    span = scores.argmax()
                    start = self._starts[span]
                    end = self._reach(start, free)
                    if end - start <= max_padding:
                        break
                    allocated = [
                        end - start,
                        1,
                        self.loss_before[end] - self.loss_before[start],
                    ]
                    self._starts[span] = end
                    demand[::2, span] -= allocated[::2]
                yield start, sequence, int(capacity[0] - free[0])
                free -= allocated


def _pack_pool(
    examples: pa.Table, capacity: Sequence[int], max_padding: int
) -> pa.Table:
    examples = examples.sort_by(
        [(name, "ascending") for name in ("doc_id", "ids", "n_prompt")]
    )
    ids, byte_bounds = flatten_bytes(examples["ids"].combine_chunks())
    bounds = byte_bounds // TOKEN_ID_DTYPE.itemsize
    token_counts = np.diff(bounds)
    loss_starts = np.repeat(bounds[:-1] + examples["n_prompt"].to_numpy(), token_counts)
    loss_mask = (np.arange(bounds[-1]) >= loss_starts).astype(np.uint8)

    pool = _SpanPool(bounds, loss_mask, np.array(capacity, float))
    starts, sequences, offsets = np.array(sorted(pool.placements(max_padding))).T
    piece_bounds = np.append(starts, bounds[-1])
    example_indices = np.searchsorted(bounds, starts, side="right") - 1
    return pa.table(
        {
            "doc_id": examples["doc_id"].take(example_indices),
            "start": starts - bounds[example_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": token_counts[example_indices],
            "sequence_id": (examples["pool"][0].as_py() << 32) + sequences,
            "offset": offsets,
            "loss_tokens": np.diff(pool.loss_before[piece_bounds]),
            "ids": unflatten_bytes(ids, piece_bounds * TOKEN_ID_DTYPE.itemsize).cast(
                pa.binary()
            ),
            "loss_mask": unflatten_bytes(loss_mask, piece_bounds).cast(pa.binary()),
        }
    )


def pack_examples(
    examples: DataFrame,
    n_pools: int,
    limits: SequenceLimits = SequenceLimits(),
    max_padding: int | None = None,
) -> DataFrame:
    """Pack `(doc_id, ids, n_prompt)` examples, masking the first `n_prompt` tokens from the loss.

    Returns one row per piece: `doc_id`, its `start` and `length` within the example's `doc_tokens`
    tokens, its `sequence_id` and `offset` in that sequence, `loss_tokens`, `ids` and a `loss_mask`
    of one byte per token. An example is split if it exceeds the limits on its own, or to fill a gap
    of more than `max_padding` tokens when nothing fits whole.

    Rows without tokens are dropped, and duplicate rows are distributed round-robin across pools.
    Ties go to the smaller id, and the result does not depend on how the input is partitioned.
    """
    numbered = number_duplicates(examples.select("doc_id", "ids", "n_prompt"))
    return _pack_by_pool(numbered, n_pools, limits, max_padding)


def _pack_by_pool(
    examples: DataFrame, n_pools: int, limits: SequenceLimits, max_padding: int | None
) -> DataFrame:
    capacity = astuple(limits)
    padding_limit = limits.tokens if max_padding is None else max_padding
    base_pool = pmod(xxhash64("doc_id", "ids"), lit(n_pools))
    pooled = examples.filter(length("ids") > 0).select(
        ((base_pool + col("copy")) % n_pools).cast("int").alias("pool"),
        col("doc_id").cast("long"),
        "ids",
        coalesce(col("n_prompt").cast("long"), lit(0)).alias("n_prompt"),
    )
    return (
        pooled.repartitionById(shuffle_partitions(examples.sparkSession), "pool")
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, capacity, padding_limit), _PIECE_SCHEMA
        )
    )


def _count_pools(df: DataFrame, columns: Sequence[str], pool_bytes: int) -> int:
    text_bytes = reduce(
        add, (octet_length(text_or_empty(column)).cast("long") for column in columns)
    )
    return (df.select(F.sum(text_bytes + _ROW_BYTES)).first()[0] or 0) // pool_bytes + 1


def _tokenize(df: DataFrame, columns: Sequence[str], tokenizer_file: str) -> DataFrame:
    numbered = number_duplicates(df.select("doc_id", *columns))
    return encode_columns(numbered, columns, tokenizer_file, keys=["doc_id", "copy"])


def _token_id_literal(token_id: int) -> Column:
    return lit(np.array(token_id, TOKEN_ID_DTYPE).tobytes())


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(),
    eos_id: int = 1,
    max_padding: int = 8,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize documents, append `eos_id` and pack them. All tokens are included in the loss.

    An empty text produces only the EOS token. Each pool holds about `pool_bytes` of text.
    """
    examples = _tokenize(docs, ["text"], tokenizer_file).select(
        "doc_id",
        "copy",
        concat("text", _token_id_literal(eos_id)).alias("ids"),
        lit(0).alias("n_prompt"),
    )
    return _pack_by_pool(
        examples, _count_pools(docs, ["text"], pool_bytes), limits, max_padding
    )


def pack_instructions(
    pairs: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(segments=32, loss_tokens=1536),
    eos_id: int = 1,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize and pack `(doc_id, prompt, response)` rows, splitting only those over a limit.

    The loss covers the response and trailing `eos_id`. Null prompts and responses count as empty.
    """
    columns = ["prompt", "response"]
    examples = _tokenize(pairs, columns, tokenizer_file).select(
        "doc_id",
        "copy",
        concat(*columns, _token_id_literal(eos_id)).alias("ids"),
        (length("prompt") / TOKEN_ID_DTYPE.itemsize).alias("n_prompt"),
    )
    return _pack_by_pool(
        examples, _count_pools(pairs, columns, pool_bytes), limits, max_padding=None
    )


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, `loss_mask` and `segment_lengths`.

    A sequence is padded to the token limit unless its length is a power of two.
    """

    def concat_field(field: str) -> Column:
        return aggregate(col("pieces")[field], lit(b""), lambda acc, x: concat(acc, x))

    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "ids", "loss_mask"))
    )
    padded_length = (
        when(bit_count("n") == 1, col("n")).otherwise(limits.tokens).cast("int")
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n"))
        .select(
            "sequence_id",
            rpad(
                concat_field("ids"),
                padded_length * TOKEN_ID_DTYPE.itemsize,
                _token_id_literal(pad_id),
            ).alias("ids"),
            rpad(concat_field("loss_mask"), padded_length, lit(b"\0")).alias(
                "loss_mask"
            ),
            col("pieces.length").alias("segment_lengths"),
        )
    )
