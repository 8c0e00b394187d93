"""Daily play count forecasts per artist."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.plays import (
    filter_before_date,
    deduplicate_plays,
    filter_known_artists,
    with_play_date,
)
from earshot.session import checkpoint


def forecast_artist_plays(
    history: DataFrame, cut: date, days: int = 7, half_life_days: float = 21
) -> DataFrame:
    """Return forecast and actual daily plays per known artist for ``days`` days from ``cut``.

    Per-artist counts are too noisy to estimate weekly seasonality, so the forecast is top-down:
    the expected total plays for the weekday, times the artist's share of all plays. Both are
    exponentially smoothed with a half-life of ``half_life_days``.
    """
    plays = filter_known_artists(
        filter_before_date(history, cut + timedelta(days=days))
    )
    daily_counts = checkpoint(
        with_play_date(deduplicate_plays(plays))
        .groupBy("artist_name", "play_date")
        .agg(F.count("*").alias("plays"))
    )
    training = daily_counts.filter(F.col("play_date") < cut)
    weight = F.pow(0.5, F.date_diff(F.lit(cut), "play_date") / half_life_days)
    weighted_plays = F.sum(weight * F.col("plays")).alias("weighted")
    weekday_totals = (
        training.groupBy("play_date")
        .agg(F.sum("plays").alias("plays"))
        .groupBy(F.weekday("play_date").alias("weekday"))
        .agg(weighted_plays, F.sum(weight).alias("weight"))
        .filter(F.col("weight") > 0)
        .collect()
    )
    total = sum(row.weighted for row in weekday_totals)
    rates = {row.weekday: row.weighted / row.weight / total for row in weekday_totals}
    horizon = [
        F.struct(
            F.lit(day).alias("play_date"),
            F.lit(rates.get(day.weekday(), 0.0)).alias("rate"),
        )
        for day in (cut + timedelta(days=offset) for offset in range(days))
    ]
    return (
        training.groupBy("artist_name")
        .agg(weighted_plays)
        .select("*", F.inline(F.array(*horizon)))
        .join(daily_counts, ["artist_name", "play_date"], "left")
        .select(
            "artist_name",
            "play_date",
            F.coalesce("plays", F.lit(0)).alias("plays"),
            F.round(F.col("weighted") * F.col("rate"), 6).alias("forecast"),
        )
    )
