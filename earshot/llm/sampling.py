"""Size-bounded stratified sampling of labeled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.tasks import sanitize_text
from earshot.operators.ordered import preceding_rows_window
from earshot.session import materialize_to_parquet

MAX_LABELS = 1000
_DRAW_RANGE = 1 << 53
_OVERSAMPLING_FACTOR = 2


def sample_by_label(
    df: DataFrame, label_col: str, text_col: str, sample_bytes: int
) -> DataFrame:
    """Sample distinct ``(label, text)`` rows, adding a hash of the text as ``draw``.

    Each label gets an equal share of ``sample_bytes`` and may exceed it by less than one text.
    Rows with a null label or a null or empty text are dropped. The sample depends only on the
    texts, not on row order or duplicate counts. Raises ``ValueError`` if there are more than
    ``MAX_LABELS`` labels.
    """
    text_bytes = F.octet_length("text")
    text_hash = F.col("draw")
    valid_df = (
        df.select(
            F.col(label_col).cast("string").alias("label"),
            sanitize_text(text_col).alias("text"),
        )
        .filter(F.col("label").isNotNull() & (text_bytes > 0))
        .withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(_DRAW_RANGE)))
    )
    label_stats = (
        valid_df.groupBy("label")
        .agg(F.sum(text_bytes), F.min(text_hash))
        .take(MAX_LABELS + 1)
    )
    if len(label_stats) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
    if not label_stats:
        return valid_df.limit(0)
    bytes_per_label = sample_bytes / len(label_stats)
    cutoffs = [
        max(
            min_hash,
            int(
                _DRAW_RANGE
                * min(1, _OVERSAMPLING_FACTOR * bytes_per_label / total_bytes)
            ),
        )
        for _, total_bytes, min_hash in label_stats
    ]
    cutoff_by_label = F.map_from_arrays(
        F.lit([row.label for row in label_stats]), F.lit(cutoffs)
    )
    sampled_df = valid_df.filter(
        text_hash <= cutoff_by_label[F.col("label")]
    ).distinct()
    preceding_bytes = F.zeroifnull(
        F.sum(text_bytes).over(preceding_rows_window(["label"], ["draw"]))
    )
    return materialize_to_parquet(
        sampled_df.withColumn("taken", preceding_bytes)
        .filter(F.col("taken") < bytes_per_label)
        .drop("taken")
    )
