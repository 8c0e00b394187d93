"""Chat turn markers, and escaping that prevents message text from being read as a marker."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
# Opening and closing markers for each standard role, and for turns with a null role.
TURN_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
    None: ("[TURN]", "[/TURN]"),
}
# A custom role is written as this marker and the role name, followed by the null-role markers.
ROLE_MARKER = "[ROLE]"
SPECIAL_TOKENS = [
    *(marker for pair in TURN_MARKERS.values() for marker in pair),
    ROLE_MARKER,
]


def escape(text: Column | str) -> Column:
    """Double each backslash, and insert one after the first character of each marker."""
    marker_starts = "|".join(
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
        for marker in SPECIAL_TOKENS
    )
    return F.regexp_replace(text, rf"\\|{marker_starts}", r"$0\\")


def unescape(text: Column | str) -> Column:
    """Reverse the escaping applied by :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")
