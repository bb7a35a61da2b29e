"""Language identification with a string kernel and kernel ridge regression.

The kernel counts the character n-grams, up to a maximum length, that two texts have in common, and
is normalized so that self-similarity is 1. N-grams are hashed to a fixed number of features. A
one-vs-rest regression per language is solved in the span of a few landmark texts (the Nystroem
method), so the normal equations have a fixed size and can be summed across tasks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from linernotes.operators.ordering import top_n_per_group
from linernotes.sources.scratch import stage

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_BATCH = 32
_CHARS_PER_BLOCK = 1 << 16
_FIT_TASKS = 16
_TEXTS_PER_LANGUAGE = 1000
_N_LANDMARKS = 256


def has_letter(text: Column) -> Column:
    """Check whether the text contains a Unicode letter, which language identification requires."""
    return text.rlike(r"\p{L}")


def ngram_hashes(codepoints: np.ndarray, max_ngram: int) -> Iterator[np.ndarray]:
    """Yield the 32-bit hashes of all code point n-grams for each n from 1 to `max_ngram`."""
    hashes = np.zeros(len(codepoints) + 1, np.uint32)
    for offset in range(max_ngram):
        hashes = ((hashes ^ hashes >> 15)[:-1] + codepoints[offset:]) * _HASH_MULTIPLIER
        yield hashes


@dataclass(frozen=True)
class PresenceKernel:
    """The blended-spectrum presence kernel, which ignores case, digits and most ASCII symbols."""

    max_ngram: int = 4
    feature_bits: int = 16

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """Return a boolean feature presence matrix with one row per text."""
        present = np.zeros((len(texts), 1 << self.feature_bits), bool)
        for row, text in zip(present, texts, strict=True):
            padded = f" {text.lower()} "
            for start in range(0, len(padded), _CHARS_PER_BLOCK):
                block = padded[start : start + _CHARS_PER_BLOCK + self.max_ngram - 1]
                codepoints = np.maximum(
                    np.frombuffer(block.encode("utf-32-le"), "<u4"), ord("a") - 1
                )
                for hashes in ngram_hashes(codepoints, self.max_ngram):
                    row[(hashes >> 32 - self.feature_bits).astype(np.intp)] = True
        return present


def _normalized_matmul(presence: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply the L2-normalized presence vectors by `matrix`."""
    norms = np.sqrt([np.count_nonzero(row) for row in presence])
    return presence.astype(np.float32) @ matrix / norms[:, None]


def _unpack_normalized_columns(packed: np.ndarray) -> np.ndarray:
    vectors = np.unpackbits(packed, axis=1).astype(np.float32)
    vectors /= np.sqrt(vectors.sum(axis=1, keepdims=True))
    return vectors.T


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """One-vs-rest regressions stored as a `weights` matrix: landmark features times coefficients.

    Multiplying a text's features by the weights equals its landmark kernels times the coefficients.
    """

    kernel: PresenceKernel
    languages: tuple[str, ...]
    weights: np.ndarray

    def predict_batch(self, texts: pa.Array) -> pa.Array:
        """Compute `predict` for an Arrow array. Each text must be null or contain a letter."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(texts.is_valid()) if self.languages else []
        for start in range(0, len(valid_indices), _TEXTS_PER_BATCH):
            batch = valid_indices[start : start + _TEXTS_PER_BATCH]
            outputs = _normalized_matmul(
                self.kernel.presence(texts.take(batch).to_pylist()), self.weights
            )
            labels[batch] = [
                self.languages[lang_index] for lang_index in outputs.argmax(axis=1)
            ]
            scores[batch] = outputs.max(axis=1).clip(0, 1)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    def predict(self, text: Column) -> Column:
        """Return a struct of the full text's predicted `lang` and its regression `score` in [0, 1].

        The score is near 0 for text unlike the training data. Ties go to the language that sorts
        first. Null texts and texts without letters get `und` with score 0, as do all texts if the
        model has no languages.
        """
        predict_udf = arrow_udf(
            lambda texts: self.predict_batch(texts), "lang string, score double"
        )
        return predict_udf(when(has_letter(text), make_valid_utf8(text)))


def training_sample(
    labelled: DataFrame,
    per_language: int = _TEXTS_PER_LANGUAGE,
    max_languages: int = _N_LANDMARKS,
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language, with their rank in `place`."""
    valid_df = labelled.filter(
        col("lang").isNotNull() & has_letter(col("text"))
    ).select(
        "lang", xxhash64("text").alias("hash"), make_valid_utf8("text").alias("text")
    )
    hashes = stage(valid_df.select("lang", "hash").distinct())
    counts = hashes.groupBy("lang").count()
    if counts.count() > max_languages:
        raise ValueError("there must be at least as many landmarks as languages")
    # Hashes are uniform, so the lowest fall in a predictable fraction of the range (with a margin
    # of eight standard deviations). Prefiltering before ranking avoids skew from large languages.
    fraction = (per_language + 8 * per_language**0.5 + 32) / col("count")
    candidates = hashes.join(broadcast(counts), "lang").filter(
        col("hash") / 2.0**64 + 0.5 <= fraction
    )
    sample_keys = top_n_per_group(
        candidates.drop("count"), ["lang"], ["hash"], per_language, "place"
    )
    sample = valid_df.join(broadcast(sample_keys), ["lang", "hash"])
    return stage(sample.dropDuplicates(["lang", "hash"]))


def _pack_presence(
    kernel: PresenceKernel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [
            np.packbits(kernel.presence([text.as_py()])).tobytes()
            for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "presence", pa.array(packed, pa.binary())
        )


def _landmark_kernels(presence: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the text-by-landmark kernel matrix using popcounts on packed feature bits."""
    packed = np.packbits(presence, axis=1)
    overlaps = [
        np.bitwise_count(landmarks & row).sum(axis=1, dtype=np.uint32) for row in packed
    ]
    size_products = np.outer(
        presence.sum(axis=1), np.bitwise_count(landmarks).sum(axis=1)
    )
    return np.array(overlaps) / np.sqrt(size_products)


def _sum_normal_equations(
    sample: pa.Table,
    kernel: PresenceKernel,
    landmarks: np.ndarray,
    languages: Sequence[str],
) -> pa.Table:
    """Compute K'[K Y] for one sample partition, with landmark kernels K and one-hot targets Y."""
    total = np.zeros((len(landmarks), len(landmarks) + len(languages)))
    for batch in sample.sort_by("hash").to_batches(_TEXTS_PER_BATCH):
        kernels = _landmark_kernels(
            kernel.presence(batch["text"].to_pylist()), landmarks
        )
        targets = [
            [label == lang for lang in languages] for label in batch["lang"].to_pylist()
        ]
        total += kernels.T @ np.hstack([kernels, targets])
    return pa.table({"sums": [total.tobytes()]})


def fit_language_model(
    labelled: DataFrame,
    per_language: int = _TEXTS_PER_LANGUAGE,
    n_landmarks: int = _N_LANDMARKS,
    ridge: float = 0.01,
    kernel: PresenceKernel = PresenceKernel(),
) -> LanguageModel:
    """Fit a model on `(text, lang)` rows, skipping those with a null language or no letters.

    Up to `per_language` distinct, untruncated texts per language are sampled by hash, so duplicates
    and row order do not affect the fit. The `n_landmarks` landmarks are chosen round-robin across
    languages. Only their feature bits and the summed normal equations are collected to the driver.
    """
    sample = training_sample(labelled, per_language, n_landmarks)
    landmark_rows = sorted(
        sample.select("place", "lang", "text")
        .filter(col("place") <= n_landmarks)
        .orderBy("place", "lang")
        .limit(n_landmarks)
        .mapInArrow(
            partial(_pack_presence, kernel), "place int, lang string, presence binary"
        )
        .collect()
    )
    languages = tuple(sorted({row.lang for row in landmark_rows}))
    if not languages:
        return LanguageModel(kernel, (), np.empty((0, 0), np.float32))
    landmarks = np.stack(
        [np.frombuffer(row.presence, np.uint8) for row in landmark_rows]
    )

    partial_sums = (
        sample.withColumn("part", pmod("hash", lit(_FIT_TASKS)))
        .repartition(_FIT_TASKS, "part")
        .groupBy("part")
        .applyInArrow(
            lambda group: _sum_normal_equations(group, kernel, landmarks, languages),
            "sums binary",
        )
    )
    sums = sum(np.frombuffer(row.sums) for row in sorted(partial_sums.collect()))
    gram, moments = np.hsplit(sums.reshape(len(landmarks), -1), [len(landmarks)])
    landmark_vectors = _unpack_normalized_columns(landmarks)
    # Diagonal jitter keeps the system nonsingular when landmarks have identical features.
    penalty = landmark_vectors.T @ landmark_vectors + 1e-3 * np.eye(len(landmarks))
    coefficients = np.linalg.solve(gram + ridge * penalty, moments)
    return LanguageModel(
        kernel, languages, landmark_vectors @ coefficients.astype(np.float32)
    )
