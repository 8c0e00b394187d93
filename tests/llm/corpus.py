"""Helpers for building small test corpora. All languages and texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df

SYLLABLES = {
    "north": "th an ing er st wh ou ed".split(),
    "south": "la ción os que ma ñe ta ri".split(),
    "east": "щи ко ва ны ру до жа ле".split(),
    "unknown": "xu qz kk yv pj zz".split(),
}
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n",
        "x",
        "12 345 !!!",
        "a\x00b \x1f\x85\xa0 c",
        "İSTANBUL ΟΔΟΣ Straße",
    ),
    *("é ́ é 🌙👩‍👩‍👧 中文　字", "same text twice", "same text twice"),
    *("long" * 30_000, "very long text\n" * 20_000),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row version size profile entries label draw block tokens word place words places labels score "
    "posteriors kept tally unigram id vector shard offset part path turns changes col pos _word"
).split()
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, language: str, num_words: int) -> str:
    """Generate random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only. Return an empty string for null."""
    return (text or "").translate(_LOWER_CASE)


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents(texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0, plus conflicting columns."""
    return make_documents_with_ids(enumerate(texts))


def make_documents_with_ids(rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples, plus conflicting columns."""
    return with_conflicting_columns(make_df("doc_id long, text string", rows))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
