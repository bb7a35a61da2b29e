"""Detect out-of-distribution text that is in none of a model's training languages.

Regression scores rank the known languages but are a poor test of whether any of them applies: a
single known word scores no higher than a sentence in an unknown language. This module uses *n-gram
coverage*: the fraction of a text's letter 4-grams, including repeats, that occur in at least two
training texts. Unlike the set of present features, coverage does not grow with text length.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    expr,
    make_valid_utf8,
    shiftright,
    when,
)

from linernotes.llm.language_id import LanguageModel, has_letter, ngram_hashes

_NGRAM_SIZE = 4
_FEATURE_BITS = 24
_CHARS_PER_BLOCK = 1 << 16
_MIN_TEXTS = 2
_LOW_QUANTILE = 0.1


def _iter_ngram_features(text: str) -> Iterator[np.ndarray]:
    """Yield all hashed n-grams in blocks, collapsing each run of non-letters to one separator."""
    padded = f"{text.lower()} "
    overlap = np.zeros(1, np.uint32)
    for start in range(0, len(padded), _CHARS_PER_BLOCK):
        block = padded[start : start + _CHARS_PER_BLOCK].encode("utf-32-le")
        letters = np.frombuffer(block, "<u4") * np.strings.isalpha(
            np.frombuffer(block, "<U1")
        )
        codepoints = np.concatenate([overlap, letters])
        codepoints = codepoints[np.append(True, (codepoints[1:] | codepoints[:-1]) > 0)]
        overlap = codepoints[1 - _NGRAM_SIZE :]
        *_, hashes = ngram_hashes(codepoints, _NGRAM_SIZE)
        yield hashes >> 32 - _FEATURE_BITS


def _extract_distinct_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch["text"]:
            blocks = [
                np.unique(features) for features in _iter_ngram_features(text.as_py())
            ]
            yield pa.record_batch(
                {"feature": np.unique(np.concatenate(blocks)).astype(np.int32)}
            )


def _compute_ngram_coverage(text: str, known_bits: np.ndarray) -> tuple[float, int]:
    """Return the fraction of the text's n-grams set in `known_bits` and the total n-gram count."""
    n_known = n_total = 0
    for features in _iter_ngram_features(text):
        n_known += np.count_nonzero(known_bits[features >> 6] >> (features & 63) & 1)
        n_total += len(features)
    return (n_known / n_total, n_total) if n_total else (1.0, 1)


@dataclass(frozen=True, eq=False)
class NgramCoverageModel:
    """A bitset of `known` n-grams and the per-language coverage thresholds for long texts."""

    known: np.ndarray
    thresholds: Mapping[str, float]

    def _is_familiar(self, text: str, lang: str) -> bool:
        coverage, n_ngrams = _compute_ngram_coverage(text, self.known)
        return bool(coverage + 0.5 / n_ngrams**0.5 >= self.thresholds[lang])

    def accepts(self, text: Column, model: LanguageModel, min_score: float) -> Column:
        """Check that the full text meets `min_score` and its predicted language's threshold.

        Coverage is noisy for short texts, so it may fall one standard error below the threshold.
        Null texts and texts without letters are rejected.
        """

        def accepts(texts: pa.Array) -> pa.Array:
            accepted = [
                value.is_valid
                and pred["score"] >= min_score
                and self._is_familiar(value.as_py(), pred["lang"])
                for value, pred in zip(
                    texts, model.predict_batch(texts).to_pylist(), strict=True
                )
            ]
            return pa.array(accepted, pa.bool_())

        return arrow_udf(accepts, "boolean")(
            when(has_letter(text), make_valid_utf8(text))
        )


def fit_ngram_coverage_model(sample: DataFrame) -> NgramCoverageModel:
    """Fit a coverage model on the `(text, lang)` rows returned by `training_sample`.

    Texts are scored leave-one-out. Each language's threshold is the midpoint between its
    10th-percentile coverage and the baseline coverage caused by hash collisions. Only the feature
    bitsets and one score per sampled text are collected to the driver.
    """
    bit = expr("shiftleft(1L, feature & 63)")
    bitset_words = (
        sample.select("text")
        .mapInArrow(_extract_distinct_features, "feature int")
        .groupBy("feature")
        .count()
        .filter(col("count") >= _MIN_TEXTS)
        .groupBy(shiftright("feature", 6))
        .agg(bit_or(bit), bit_or(when(col("count") > _MIN_TEXTS, bit).otherwise(0)))
    )
    known, leave_one_out_bits = np.zeros((2, 1 << _FEATURE_BITS - 6), np.int64)
    for word_index, *bits in bitset_words.collect():
        known[word_index], leave_one_out_bits[word_index] = bits

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = [
            _compute_ngram_coverage(text.as_py(), leave_one_out_bits)[0]
            for text in texts
        ]
        return pa.array(scores, pa.float64())

    scores_by_lang = defaultdict(list)
    for lang, score in sample.select(
        "lang", arrow_udf(score_batch, "double")("text")
    ).collect():
        scores_by_lang[lang].append(score)
    collision_rate = np.bitwise_count(known.view(np.uint64)).sum() / (
        1 << _FEATURE_BITS
    )
    quantiles = {
        lang: np.quantile(scores, _LOW_QUANTILE)
        for lang, scores in scores_by_lang.items()
    }
    return NgramCoverageModel(
        known,
        {lang: float(score + collision_rate) / 2 for lang, score in quantiles.items()},
    )
