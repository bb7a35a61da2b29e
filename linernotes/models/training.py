"""Shared training utilities for the supervised models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit

_PRIOR_WEIGHT = 0.01


def add_prior_examples(
    examples: DataFrame, labels: Sequence[float], **defaults: Column
) -> DataFrame:
    """Add a `weight` column and one low-weight example per label, with `defaults` as its features.

    This is a weak prior. It allows fitting a model on single-class or empty training data.
    """
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias("label"), lit(_PRIOR_WEIGHT).alias("weight")
    )
    weighted = examples.select("label", lit(1.0).alias("weight"), *defaults)
    return weighted.unionByName(prior.withColumns(defaults))
