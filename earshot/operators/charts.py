"""Leaderboards of the most played songs and artists.

Songs are grouped by title, regardless of artist. Ties are broken by name in code point order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.ranking import top_k

CHART_LENGTH = 5
PER_LISTENER = ("listener_id",)
POOLED = ()

ARTISTS = "artists"
SONGS = "songs"
CHART_COLUMNS = {ARTISTS: "artist_name", SONGS: "song_name"}

# Display labels for a leaderboard's name and total columns.
DISPLAY_LABELS = {
    "song_name": ("Song", "Song Count"),
    "artist_name": ("Artist", "Artist Song Count"),
}


def count_plays(
    plays: DataFrame, name_col: str, by: Sequence[str] = PER_LISTENER
) -> DataFrame:
    """Count plays per ``name_col`` value as ``total``. Nulls form a group with a total of 0."""
    return plays.groupBy(*by, name_col).agg(F.count(name_col).alias("total"))


def rank_top_n(
    totals: DataFrame, name_col: str, length: int, by: Sequence[str]
) -> DataFrame:
    """Return each group's top ``length`` rows by ``total``, with their ``rank``."""
    order = [F.desc("total"), F.asc_nulls_last(name_col)]
    return top_k(totals, by, order, length).select(*by, "rank", name_col, "total")


def build_leaderboard(
    plays: DataFrame,
    name_col: str,
    length: int = CHART_LENGTH,
    by: Sequence[str] = PER_LISTENER,
) -> DataFrame:
    """Return each group's ``length`` most played values of ``name_col``."""
    return rank_top_n(count_plays(plays, name_col, by), name_col, length, by)


def apply_display_labels(leaderboard: DataFrame, display: bool = True) -> DataFrame:
    """Rename leaderboard columns to their display labels, in snake_case if ``display`` is false."""
    (name_col,) = DISPLAY_LABELS.keys() & leaderboard.columns
    labels = DISPLAY_LABELS[name_col]
    if not display:
        labels = [label.lower().replace(" ", "_") for label in labels]
    return leaderboard.withColumnsRenamed(
        dict(zip((name_col, "total"), labels, strict=True))
    )


def explode_chart_entries(
    plays: DataFrame, by: Sequence[str] = PER_LISTENER
) -> DataFrame:
    """Explode each play into a (``chart``, ``name``) row per chart, to build both in one pass."""
    entries = [
        F.struct(F.lit(chart).alias("chart"), F.col(column).alias("name"))
        for chart, column in CHART_COLUMNS.items()
    ]
    return plays.select(*by, F.inline(F.array(*entries)))


def count_chart_plays(plays: DataFrame, by: Sequence[str] = PER_LISTENER) -> DataFrame:
    """Count plays per ``chart`` and ``name`` as ``total``, excluding null names."""
    entries = explode_chart_entries(plays, by).filter(F.col("name").isNotNull())
    return count_plays(entries, "name", [*by, "chart"])


def build_charts(
    plays: DataFrame, length: int = CHART_LENGTH, by: Sequence[str] = PER_LISTENER
) -> DataFrame:
    """Build the artist and song charts for each group."""
    return rank_top_n(count_chart_plays(plays, by), "name", length, [*by, "chart"])
