"""Input schemas and the key columns that identify plays, tracks and pages."""

TRACK_KEY = ("song_name", "artist_name")
PLAY_KEY = ("listener_id", *TRACK_KEY, "play_time")
PAGE_KEY = ("listener_id", "page_seq")

ITEM = "struct<track: struct<name: string, artists: array<struct<name: string>>>, played_at: string>"

FEED_PAGES = (
    f"listener_id bigint, page_seq bigint, fetched_at timestamp, items array<{ITEM}>"
)
BACKFILL_PAGES = f"listener_id bigint, page_seq bigint, items array<{ITEM}>"
FEED_PAYLOADS = (
    "payload_id bigint, listener_id bigint, fetched_at timestamp, payload string"
)
PLAY_HISTORY = (
    "listener_id bigint, song_name string, artist_name string, played_at string"
)
PLAY_ARCHIVE = (
    "listener_id bigint, song_name string, artist_name string, played_at timestamp"
)
PLAY_LOG = "listener_id bigint, batch_id bigint, csv_line string"
RECIPIENTS = "listener_id bigint, recipient string"
ERASURE_REQUESTS = "request_id bigint, listener_id bigint, requested_at timestamp"

DATED_PLAYS = "listener_id bigint, song_name string, artist_name string, play_time timestamp, play_date date"
STORED_PLAYS = f"{DATED_PLAYS}, play_week date"
