"""Lapse (churn) prediction for recently active listeners."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.plays import (
    filter_before_date,
    deduplicate_plays,
    filter_from_date,
    with_play_date,
)
from earshot.session import checkpoint

RECENT_DAYS = 28
QUIET_DAYS = 14
TRAINING_WEEKS = 4


def predict_lapse(
    history: DataFrame, cut: date, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Predict the probability that a listener is inactive for the two weeks from ``cut``.

    Scores listeners active in the four weeks before ``cut``. A logistic regression is trained
    across listeners at ``training_weeks`` earlier weekly cutoffs, whose labels were all known by
    ``cut``. ``lapsed`` is the observed outcome, included for evaluation.
    """
    training_cutoffs = [
        cut - timedelta(days=QUIET_DAYS, weeks=offset)
        for offset in range(training_weeks)
    ]
    examples = checkpoint(_build_examples(history, [cut, *training_cutoffs]))
    training = examples.filter(F.col("cut") < cut)
    scoring = examples.filter(F.col("cut") == cut)
    num_examples, num_lapsed = training.agg(F.count("*"), F.count_if("lapsed")).first()
    if 0 < num_lapsed < num_examples:
        probability = _fit_probability_expr(training)
    else:
        probability = F.lit((num_lapsed + 1) / (num_examples + 2))
    return scoring.select(
        "listener_id", "recent_plays", "lapsed", probability.alias("lapse_probability")
    )


def _fit_probability_expr(training: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``features``."""
    vectors = training.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("lapsed").cast("int").alias("label"),
    )
    model = LogisticRegression(regParam=0.1).fit(vectors)
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return F.round(1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))), 6)


def _build_examples(history: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Build pre-cutoff ``features`` and a post-cutoff label per cutoff and active listener."""
    plays = filter_from_date(history, min(cutoffs) - timedelta(days=RECENT_DAYS))
    plays = filter_before_date(plays, max(cutoffs) + timedelta(days=QUIET_DAYS))
    age_days = F.date_diff("cut", "play_date")

    def count_recent_plays(days: int) -> Column:
        return F.sum(F.when(age_days.between(1, days), F.col("plays")).otherwise(0))

    def count_active_days(days: int) -> Column:
        return F.count_if(age_days.between(1, days))

    days_since_last_play = F.min(F.when(age_days > 0, age_days))
    features = [
        days_since_last_play,
        F.log(days_since_last_play),
        F.max(age_days),
        *(F.log1p(count_recent_plays(days)) for days in (7, RECENT_DAYS)),
        *(F.log1p(count_active_days(days)) for days in (7, 14, RECENT_DAYS)),
    ]
    return (
        with_play_date(deduplicate_plays(plays))
        .groupBy("listener_id", "play_date")
        .agg(F.count("*").alias("plays"))
        .withColumn("cut", F.explode(F.lit(cutoffs)))
        .filter(age_days.between(1 - QUIET_DAYS, RECENT_DAYS))
        .groupBy("listener_id", "cut")
        .agg(
            count_recent_plays(RECENT_DAYS).alias("recent_plays"),
            (F.min(age_days) > 0).alias("lapsed"),
            F.array(*features).alias("features"),
        )
        .filter(F.col("recent_plays") > 0)
    )
