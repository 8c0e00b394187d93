"""Bitmap pre-filter that avoids shuffling rows with no matching join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_BITMAP_WORDS = 1 << 19


def split_by_bitmap_filter(
    df: DataFrame, keys_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` on ``join_key`` and rows that cannot.

    The keys are hashed into a broadcast bitmap of at most 2**19 words. Saturating the bitmap only
    reduces its selectivity: every row is then passed on to the downstream join.
    """
    key_hash = F.xxhash64(join_key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_MAX_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed_df = df.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return probed_df.filter(may_match).drop("_word", "_bits"), probed_df.filter(
        ~may_match
    ).drop("_word", "_bits")
