"""Parsing of song titles into a base title and a version type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ORIGINAL = "original"

# Maps each version type to a pattern that must match the entire suffix. The first match wins.
_VERSION_PATTERNS = {
    "live": r"live(?: (?:at|from|in|on|version|session|\d{4})\b.*)?|en vivo|ao vivo",
    "acoustic": r"(?:acoustic|unplugged|stripped)(?: .*)?",
    "reissue": r"(?:.* )?(?:re-?master(?:ed)?|re-?issue|re-?recorded|edition)(?: .*)?"
    r"|(?:deluxe|mono|stereo)(?: version| mix)?|bonus track",
    "remix": r"(?:.* )?(?:re-?mix(?:ed)?|mix|rework)(?: \d{4}| by .*)?",
    "edit": r"(?:.* )?(?:edit|version)|demo|instrumental|extended|sped up|slowed",
}

# Matches the last suffix: in parentheses, in square brackets, or after a space-delimited dash.
_TITLE_SUFFIX_PATTERN = (
    r"(?:\([^()]*+\)|\[[^\[\]]*+\]|\s[-–—]\s(?!.*\s[-–—]\s)[^()\[\]]*+)\s*+\z"
)
_SUFFIX_DELIMITER_PATTERN = r"\A(?:[(\[]|\s[-–—])\s*|[\s)\]]+\z"


def split_version(title: Column) -> Column:
    """Split a title into a struct of its ``base`` title and the ``version`` of its last suffix.

    Version suffixes are stripped from right to left, so ``Rain (Remix) - Live`` is a live version
    of ``Rain``. Stripping stops at a suffix that does not denote a version, as in
    ``Rain (Part 2)``, or whose removal would leave the title empty.
    """

    def strip_suffix(acc: Column, _: Column) -> Column:
        base = F.rtrim(F.regexp_replace(acc["base"], _TITLE_SUFFIX_PATTERN, ""))
        suffix_version = _classify_version(
            F.regexp_extract(acc["base"], _TITLE_SUFFIX_PATTERN, 0)
        )
        version = F.when(acc["version"] == ORIGINAL, suffix_version).otherwise(
            acc["version"]
        )
        stripped = F.struct(base.alias("base"), version.alias("version"))
        return F.when(suffix_version.isNotNull() & (base != ""), stripped).otherwise(
            acc
        )

    suffix_delimiters = F.regexp_extract_all(title, F.lit(r"[(\[]|\s[-–—]\s"), 0)
    initial_value = F.struct(title.alias("base"), F.lit(ORIGINAL).alias("version"))
    return F.aggregate(suffix_delimiters, initial_value, strip_suffix)


def _classify_version(suffix: Column) -> Column:
    text = F.regexp_replace(suffix, _SUFFIX_DELIMITER_PATTERN, "")
    return F.coalesce(
        *(
            F.when(text.rlike(rf"(?is)\A(?:{pattern})\z"), version)
            for version, pattern in _VERSION_PATTERNS.items()
        )
    )
