"""A classifier that predicts whether a catalogue name refers to the listed album.

`(Remastered)` and `Vol. 2` change a name by a similar amount, but only the first is the same album,
so string similarity alone is not enough. The features describe *which* words differ between two
names, ignoring misspellings, and a logistic regression learns their weights from labelled pairs.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    exists,
    format_string,
    least,
    length,
    levenshtein,
    lit,
    size,
    transform,
    when,
)

from linernotes.functions.text import fold_accents, search_form, distinct_words
from linernotes.models.training import add_prior_examples
from linernotes.sources.filesystem import publish_atomically, require_absent
from linernotes.sources.scratch import scratch_path, stage
from linernotes.sources.tables import read_table

# Every fifth labelled pair is held out for evaluation.
HOLDOUT_EVERY = 5

_N_FEATURES = 2**16
_MAX_MISSPELLING_EDITS = 2
_COUNT_CAP = 3


def _unmatched_words(words_col: str, other_words_col: str) -> Column:
    """Return the words in `words_col` that are not misspellings of a word in `other_words_col`."""

    def is_misspelling(word: Column) -> Column:
        has_fuzzy_match = exists(
            other_words_col,
            lambda other: levenshtein(word, other, _MAX_MISSPELLING_EDITS) >= 0,
        )
        return (length(word) > _MAX_MISSPELLING_EDITS + 1) & has_fuzzy_match

    return F.filter(words_col, lambda word: ~is_misspelling(word))


def _with_differences(pairs: DataFrame) -> DataFrame:
    """Add `differences`, an array of feature tokens such as `+remastered`, `-live` or `edits 1`."""

    def normalize(column: str) -> Column:
        return coalesce(fold_accents(search_form(column)), lit(""))

    def prefix_words(prefix: str, column: str) -> Column:
        return transform(column, lambda word: concat(lit(prefix), word))

    n_dropped, n_added = (
        least(size(column), lit(_COUNT_CAP)) for column in ("dropped", "added")
    )
    summary_tokens = array(
        format_string("edits %d", levenshtein("listed", "offered", _COUNT_CAP)),
        format_string("dropped %d", n_dropped),
        format_string("dropped %d added %d", n_dropped, n_added),
    )
    return (
        pairs.withColumns(
            {"listed": normalize("listed_name"), "offered": normalize("catalog_name")}
        )
        .withColumn(
            "only_listed",
            array_except(distinct_words("listed"), distinct_words("offered")),
        )
        .withColumn(
            "only_offered",
            array_except(distinct_words("offered"), distinct_words("listed")),
        )
        .withColumn("dropped", _unmatched_words("only_listed", "only_offered"))
        .withColumn("added", _unmatched_words("only_offered", "only_listed"))
        .withColumn(
            "differences",
            concat(
                summary_tokens, prefix_words("-", "dropped"), prefix_words("+", "added")
            ),
        )
        .select(*pairs.columns, "differences")
    )


def _hash_features(pairs: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="differences", outputCol="features", numFeatures=_N_FEATURES
    )
    return hashing_tf.transform(pairs)


def train_match_model(labelled_pairs: DataFrame, location: str) -> None:
    """Train on `(listed_name, catalog_name, is_match)` rows and save the model to a new directory."""
    require_absent(labelled_pairs.sparkSession, location)
    pairs = _with_differences(
        labelled_pairs.dropna(subset=["catalog_name", "is_match"])
    )
    training_df = stage(
        pairs.select(col("is_match").cast("double").alias("label"), "differences")
    )
    examples = add_prior_examples(training_df, (0.0, 1.0), differences=array())
    # Without standardization, regularization affects rare words most; their labels are often wrong.
    classifier = LogisticRegression(
        regParam=0.001, standardization=False, tol=1e-4, weightCol="weight"
    )
    publish_atomically(
        labelled_pairs.sparkSession,
        location,
        classifier.fit(_hash_features(examples)).save,
    )


def score_pairs(pairs: DataFrame, location: str) -> DataFrame:
    """Score pairs with a saved model, adding the match `probability` and the `predicted` label."""
    scored = LogisticRegressionModel.load(location).transform(
        _hash_features(_with_differences(pairs))
    )
    model_probability = vector_to_array("probability")[1]
    probability = when(col("catalog_name").isNull(), 0.0).otherwise(model_probability)
    return scored.select(
        *pairs.columns,
        probability.alias("probability"),
        (probability >= 0.5).alias("predicted")
    )


def catalog_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four fifths of the labelled name pairs and score all remaining pairs."""
    pairs = read_table(spark, data_dir, "match_labels")
    is_training_pair = col("is_match").isNotNull() & (
        col("pair_id") % HOLDOUT_EVERY != 0
    )
    location = scratch_path(spark, "match-model")
    train_match_model(pairs.filter(is_training_pair), location)
    scored = score_pairs(pairs.filter(~is_training_pair), location)
    return scored.select("pair_id", "is_match", "probability", "predicted")
