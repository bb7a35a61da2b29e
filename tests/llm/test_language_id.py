import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from linernotes.llm.language_id import PresenceKernel, fit_language_model
from tests.llm.corpus import random_text, table

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "aa": ("ta", "ko", "mi", "ren", "su"),
    "bb": ("at", "ok", "im", "ner", "us"),
    "cc": ("да", "ко", "ли", "то", "не"),
}


def make_labelled_df(spark, rows):
    return table(spark, rows, "lang string, text string")


def make_samples(seed, n_per_language, n_words=20):
    rng = random.Random(seed)
    return [
        (lang, random_text(rng, n_words, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(n_per_language)
    ]


def predict_languages(spark, model, texts):
    predictions_df = table(spark, zip(texts), "text string").select(
        "text", model.predict(col("text"))
    )
    return dict(predictions_df.collect())


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "tako tako"), ("zz", None), ("zz", "123")]
    return fit_language_model(
        make_labelled_df(spark, make_samples(0, 60) + invalid_rows), 40, n_landmarks=30
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    first, second = PresenceKernel(max_ngram=3).presence(["banana", "Bandana"])
    ngrams = [
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}
        for text in (" banana ", " bandana ")
    ]
    assert (first.sum(), (first & second).sum()) == (
        len(ngrams[0]),
        len(ngrams[0] & ngrams[1]),
    )


def test_predicts_language_of_held_out_texts(spark, model):
    held_out = make_samples(1, 50, n_words=6)
    predictions = predict_languages(spark, model, [text for _, text in held_out])
    assert model.languages == ("aa", "bb", "cc")
    assert all(
        predictions[text].lang == lang and 0.3 < predictions[text].score <= 1
        for lang, text in held_out
    )


def test_handles_texts_without_letters_unknown_scripts_and_long_texts(spark, model):
    padded_text = "1 " * 500_000 + make_samples(2, 1)[2][1]
    predictions = predict_languages(
        spark, model, [None, "", " 12 !? 😀", "漢字だけで書かれた文章です", padded_text]
    )
    assert (
        predictions[None] == predictions[""] == predictions[" 12 !? 😀"] == ("und", 0.0)
    )
    assert predictions["漢字だけで書かれた文章です"].score < 0.1
    assert predictions[padded_text].lang == "cc"


def test_fit_matches_exact_kernel_ridge_when_all_texts_are_landmarks(spark):
    train_rows = make_samples(3, 8)
    test_texts = [text for _, text in make_samples(4, 3, n_words=3)]
    fitted_model = fit_language_model(
        make_labelled_df(spark, train_rows + train_rows[:5]), ridge=0.1
    )

    def featurize(texts):
        presence = fitted_model.kernel.presence(texts).astype(float)
        return presence / np.linalg.norm(presence, axis=1, keepdims=True)

    x_train = featurize([text for _, text in train_rows])
    y_train = np.array(
        [[lang == label for label in SYLLABLES] for lang, _ in train_rows], float
    )
    coefficients = np.linalg.solve(
        x_train @ x_train.T + 0.1 * np.eye(len(train_rows)), y_train
    )
    expected = (featurize(test_texts) @ x_train.T @ coefficients).max(axis=1)
    predictions = predict_languages(spark, fitted_model, test_texts)
    assert [predictions[text].score for text in test_texts] == pytest.approx(
        expected, abs=1e-3
    )


def test_predicts_undetermined_without_training_labels(spark):
    untrained_model = fit_language_model(make_labelled_df(spark, [(None, "tako")]))
    assert predict_languages(spark, untrained_model, ["tako"]) == {"tako": ("und", 0.0)}


def test_rejects_fewer_landmarks_than_languages(spark):
    with pytest.raises(ValueError, match="landmarks"):
        fit_language_model(make_labelled_df(spark, make_samples(0, 2)), n_landmarks=2)
