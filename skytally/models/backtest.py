"""Backtest a model on flights scheduled after its training period."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.amounts import ratio
from skytally.functions.times import timestamp_literal
from skytally.sources.stored import StoredTable

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = "2017-09-01"
PROBABILITY_BINS = 10_000


def split_at_cutoff(df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split by scheduled departure into rows before the ISO date ``cutoff`` and on or after it."""
    is_before_cutoff = F.col("scheduled_departure") < timestamp_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def save_predictions_and_metrics(
    predictions: DataFrame, folder: str, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Save the predictions and the single row of metrics that ``evaluate`` computes from them."""
    spark = predictions.sparkSession
    predictions_table = StoredTable(spark, f"{folder}/predictions")
    metrics_table = StoredTable(spark, f"{folder}/quality")
    predictions_table.replace(predictions)
    metrics_table.replace(evaluate(predictions_table.read()))
    if log.isEnabledFor(logging.INFO):
        log.info(
            "quality of the predictions in %s: %s",
            folder,
            metrics_table.read().first().asDict(),
        )
    return predictions_table.read()


def chance_quality(predictions: DataFrame, outcome: str) -> DataFrame:
    """Compute ranking and calibration metrics for ``probability`` against a boolean outcome.

    ``auc`` is the area under the ROC curve. It is approximated from a histogram of the
    probabilities, so only ``PROBABILITY_BINS`` rows are ever sorted.
    """
    bins = predictions.groupBy(
        F.floor(F.col("probability") * PROBABILITY_BINS).alias("bin")
    ).agg(
        F.count_if(outcome).alias("yes"),
        F.count_if(~F.col(outcome)).alias("no"),
        F.sum("probability").alias("expected"),
    )
    negatives_below = F.sum("no").over(Window.orderBy("bin")) - F.col("no") / 2
    n_pos, n_neg = F.sum("yes"), F.sum("no")
    return bins.withColumn("outranked", negatives_below).agg(
        F.coalesce(n_pos + n_neg, F.lit(0)).alias("rows"),
        ratio(
            F.sum(F.col("yes") * F.col("outranked")), n_pos.cast("double") * n_neg
        ).alias("auc"),
        ratio(F.sum("expected"), n_pos + n_neg).alias("mean_probability"),
        ratio(n_pos, n_pos + n_neg).alias("actual_share"),
    )
