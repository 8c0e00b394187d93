"""Default reporting dates for plans.

Snapshots are static, so plans use fixed dates where a scheduled job would use the current time.
"""

from datetime import UTC, date, datetime

AS_OF = date(2024, 1, 30)
NOW = datetime(2024, 1, 31, tzinfo=UTC)

# Training cutoffs are early enough to hold out later plays for evaluation.
LAPSE_CUT = date(2024, 1, 8)
ARTIST_MODEL_CUT = date(2024, 1, 15)
TRACK_MODEL_CUT = date(2024, 1, 23)
