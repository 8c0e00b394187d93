"""Extract track metadata (duration, album and explicit flag) from raw responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators import feed
from earshot.operators.plays import with_known_track
from earshot.schemas import TRACK_KEY

METADATA_TYPES = {
    "duration_ms": "bigint",
    "album_name": "string",
    "is_explicit": "boolean",
}

# Read metadata fields as strings so that a type mismatch affects only that field.
_ITEM_SCHEMA = (
    "struct<track: struct<name: string, artists: array<struct<name: string>>,"
    " duration_ms: string, album: struct<name: string>, explicit: string>>"
)


def extract_track_observations(responses: DataFrame) -> DataFrame:
    """Return one row per item with a known track.

    Each non-null metadata field is a struct of its fetch time (``seen``) and its ``value``.
    """
    track = F.col("item.track")
    fetched_at = F.col("fetched_at")
    duration = track["duration_ms"].try_cast("bigint")
    values = [
        F.when(duration > 0, duration),
        track["album"]["name"],
        track["explicit"].try_cast("boolean"),
    ]
    metadata_cols = [
        F.when(
            value.isNotNull(), F.struct(fetched_at.alias("seen"), value.alias("value"))
        ).alias(name)
        for name, value in zip(METADATA_TYPES, values, strict=True)
    ]
    items = feed.parse_responses(responses, _ITEM_SCHEMA).select(
        fetched_at, F.explode("items").alias("item")
    )
    return with_known_track(
        items.select(
            track["name"].alias("song_name"),
            F.get(track["artists"], 0)["name"].alias("artist_name"),
            *metadata_cols,
            fetched_at.alias("first_seen"),
            fetched_at.alias("last_seen"),
        )
    )


def combine(rows: DataFrame) -> DataFrame:
    """Merge observations and earlier results into one row per track.

    Input order and duplicates do not affect the result. Each metadata field keeps its latest
    value, with ties broken by the largest value.
    """
    return rows.groupBy(*TRACK_KEY).agg(
        *(F.max(name).alias(name) for name in METADATA_TYPES),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def unwrap_metadata_values(rows: DataFrame) -> DataFrame:
    """Replace each metadata struct with its value, dropping the observation time."""
    return rows.withColumns({name: F.col(name)["value"] for name in METADATA_TYPES})
