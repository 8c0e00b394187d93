"""Edge-case test snapshot. All data is synthetic, including malformed text and e-mail addresses.

Timestamps are coarse-grained and names have low cardinality, so ties, exact gap boundaries and
duplicates are common. The data is skewed: one listener accounts for over a third of every table.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SHARED_ACCOUNT = -7
LISTENERS = [SHARED_ACCOUNT] * 12 + [0, 2**62, *range(1, 19)]

SONGS = [
    *["Rain"] * 8,
    *(
        "rain",
        " Rain ",
        "Rain (Live)",
        "Home",
        "Home",
        "Déjà vu",
        "De\u0301ja\u0300  vu",
    ),
    *(
        None,
        "",
        " ",
        "null",
        "NA",
        "0042",
        "#1",
        "100% %s",
        "🌙",
        "\uffee",
        "long " * 600,
    ),
    *('Say "Hi", ok', '"', "back\\", "two\nlines", "dos\r\nline", "tab\tbed"),
]
ARTISTS = [
    *["Ash"] * 6,
    *("ASH", "Asp", "Birch", "Birch", "Cedar, Oak & Elm", None, ""),
    *("Ünal", "U\u0308nal", "🌲", "\uffee"),
    *(
        "Evergreens",
        "Evergreen",
        "Evergreem",
        "Overgreem",
        "Evegrreens",
        "Larchway",
        "Larchwa",
    ),
]
BAD_TIMES = [
    *(
        None,
        "",
        "unknown",
        "1706569699224",
        "2024-01-30",
        "2024-01-30T10:0",
        "30/01/2024 10:00",
    ),
    *("2024-02-30T10:00:00Z", "2024-01-30T24:00:00Z", "2024-01-30T10:00:60Z"),
    *("2024-01-30T10:00:00", "2024-01-30 10:00:00Z", "2024-01-30T10:00:00.1234567Z"),
    *(
        "2024-01-30T10:00:00+18:01",
        "2024-01-30T10:00:00+0200",
        "2024-01-30T10:00:00Z\n",
    ),
]
BAD_RECORDS = [
    *(
        None,
        "",
        ",SONG_NAME,ARTIST_NAME,PLAYED_AT",
        '3,"cut',
        "Rain,Ash,2024-01-30T10:00:00Z",
    ),
    *('4,a"b,Ash,2024-01-30T10:00:00Z', '5,"a"b,Ash,2024-01-30T10:00:00Z'),
    *(
        "-1,Rain,Ash,2024-01-30T10:00:00Z",
        "1234567890123456789,Rain,Ash,2024-01-30T10:00:00Z",
    ),
    "6,Rain,Ash,2024-01-30T10:00:00Z7,Home,Ash,2024-01-30T10:05:00Z",
    "8,a\nb,,2024-01-30T10:00:00Z",
]
BAD_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "<html></html>",
        '{"items":null}',
        '{"items":{}}',
        '[{"items":[]}]',
    ),
    *('{"items":[]} more', '{"items":[]}}', '{"items":[]},{}'),
    *('{"items":[]},{"_end":true}] junk', '{"items":[]},{"_end":"0"}] junk'),
    *("{'items':[]}", '{"items":[],"a":"cu'),
    *(
        '{"error":{"status":401}}',
        '{"error":{}}',
        '{"error":"text"}',
        '{"error":{"status":401,',
    ),
]
# Sessions start shortly before week, year, reporting period and day boundaries.
START_TIMES = [
    datetime(*parts, tzinfo=UTC)
    for parts in [
        *((2023, 12, day, 23) for day in (3, 4, 17, 24, 31)),
        *((2024, 1, day, 23) for day in (7, 14, 21, 22, 28, 29, 30)),
        *((2024, 1, 30, hour) for hour in (2, 21)),
    ]
]

_ARTIST_TYPE = pa.struct({"name": pa.string()})
_TRACK_TYPE = pa.struct({"name": pa.string(), "artists": pa.list_(_ARTIST_TYPE)})
_COLUMN_TYPES = {
    "listener_id": pa.int64(),
    "batch_id": pa.int64(),
    "page_seq": pa.int64(),
    "payload_id": pa.int64(),
    "request_id": pa.int64(),
    "requested_at": pa.timestamp("us", "UTC"),
    "fetched_at": pa.timestamp("us", "UTC"),
    "items": pa.list_(pa.struct({"track": _TRACK_TYPE, "played_at": pa.string()})),
}
_TABLE_COLUMNS = {
    "play_history": "listener_id song_name artist_name played_at",
    "play_archive": "listener_id song_name artist_name played_at",
    "play_log": "listener_id batch_id csv_line",
    "feed_pages": "listener_id page_seq fetched_at items",
    "backfill_pages": "listener_id page_seq items",
    "feed_payloads": "payload_id listener_id fetched_at payload",
    "recipients": "listener_id recipient",
    "erasure_requests": "request_id listener_id requested_at",
}


def write_snapshot(snapshot_dir: Path, **tables: list[tuple]) -> None:
    """Write a snapshot from lists of rows. Omitted tables are written empty."""
    for table, columns in _TABLE_COLUMNS.items():
        types = (
            {**_COLUMN_TYPES, "played_at": _COLUMN_TYPES["fetched_at"]}
            if table == "play_archive"
            else _COLUMN_TYPES
        )
        schema = pa.schema(
            {name: types.get(name, pa.string()) for name in columns.split()}
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), snapshot_dir / f"{table}.parquet"
        )


def write_edge_case_snapshot(snapshot_dir: Path, seed: int = 0) -> None:
    """Write all tables from a single synthetic listening history."""
    generator = _SnapshotGenerator(seed)
    plays = generator.plays()
    loaded_plays = [
        play
        for play in plays
        if play[3] < START_TIMES[play[0] % 6 + 7] + timedelta(hours=2)
    ]
    recent_plays = [play for play in plays if play[3] >= START_TIMES[7]]
    addresses = [
        "a@mail.example",
        "  B@Mail.example ",
        None,
        "",
        " ",
        "a@x.example\nb@x.example",
    ]
    write_snapshot(
        snapshot_dir,
        play_history=generator.copies(
            (listener_id, song, artist_names[0], generator.spell(play_time))
            for listener_id, song, artist_names, play_time in loaded_plays
            if listener_id != 3
        ),
        play_archive=generator.copies(
            (listener_id, song, artist_names[0], generator.mostly(play_time, [None]))
            for listener_id, song, artist_names, play_time in loaded_plays
            if listener_id % 2
        ),
        play_log=generator.copies(
            generator.log_record(play) for play in loaded_plays if play[0] % 3
        ),
        feed_pages=generator.copies(generator.pages(recent_plays, [0, 1, 3, 20, 21])),
        backfill_pages=generator.copies(
            (listener_id, seq, items)
            for listener_id, seq, _, items in generator.pages(recent_plays, [0, 2, 5])
        ),
        feed_payloads=generator.payloads(generator.pages(recent_plays, [0, 1, 2, 3])),
        recipients=[
            (listener_id, addresses[listener_id // 3 % 6])
            for listener_id in range(-6, 20)
        ],
        erasure_requests=[
            (n, listener_id, None)
            for n, listener_id in enumerate([SHARED_ACCOUNT, 5, 5, 99, None])
        ],
    )


def _with_track_metadata(item: dict | None, index: int) -> dict | None:
    """Add raw-response track metadata to an item, varying it between occurrences by ``index``."""
    metadata = {
        "duration_ms": [200_000, 420_500, None, 0, -5, 1.5, 90_000][index % 7],
        "album": [{"name": "Dusk"}, {"name": "dawn"}, {"name": None}, None, {}][
            index % 5
        ],
        "explicit": [True, False, None][index % 3],
    }
    return (
        item | {"track": item["track"] | metadata} if item and item["track"] else item
    )


class _SnapshotGenerator(random.Random):
    def mostly(self, value, alternatives: list, rate: float = 0.04):
        return self.choice(alternatives) if self.random() < rate else value

    def copies(self, rows) -> list[tuple]:
        """Return the rows in random order, dropping some and duplicating others."""
        sampled_rows = [
            row for row in rows for _ in range(self.mostly(1, [0, 2, 3], 0.15))
        ]
        return self.sample(sampled_rows, len(sampled_rows))

    def plays(self) -> list[tuple]:
        plays = []
        for _ in range(150):
            listener_id = self.choice(LISTENERS)
            play_time = self.choice(START_TIMES) + timedelta(
                minutes=self.choice([0, 30, 60])
            )
            is_burst = self.random() < 0.06
            gap_minutes = [0, 0.5, 1] if is_burst else [0, 5, 5, 10, 30, 200]
            song, artist_names = "Rain", ["Ash"]
            for _ in range(90 if is_burst else self.randint(1, 25)):
                if self.random() < 0.7:
                    guest_artists = [f"Guest {self.randrange(4)}", "Ash", None]
                    song = self.choice(SONGS)
                    artist_names = [self.choice(ARTISTS)]
                    artist_names += self.sample(
                        guest_artists, self.mostly(0, [1, 2], 0.03)
                    )
                plays.append((listener_id, song, artist_names, play_time))
                play_time += timedelta(minutes=self.choice(gap_minutes))
                play_time += timedelta(microseconds=self.mostly(0, [1, 100_000]))
        return plays

    def spell(self, timestamp: datetime) -> str | None:
        offset = timedelta(minutes=self.mostly(0, [120, -330, 1080, -1080], 0.3))
        iso_string = timestamp.astimezone(timezone(offset)).isoformat(
            timespec="microseconds"
        )
        local_time = self.choice(
            [iso_string[:26], iso_string[:26].rstrip("0").rstrip(".")]
        )
        tz_suffix = self.choice(
            [iso_string[26:], iso_string[26:].removesuffix(":00") if offset else "Z"]
        )
        return self.mostly(local_time + tz_suffix, BAD_TIMES)

    def log_record(self, play: tuple) -> tuple:
        listener_id, song, artist_names, play_time = play
        line = io.StringIO()
        writer = csv.writer(
            line, quoting=self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL], 0.2)
        )
        writer.writerow(
            [self.randrange(12), song, artist_names[0], self.spell(play_time)]
        )
        return (
            listener_id,
            play_time.toordinal() * 10**10,
            self.mostly(line.getvalue()[:-2], BAD_RECORDS, 0.1),
        )

    def item(self, play: tuple) -> dict | None:
        _, song, artist_names, play_time = play
        artist_structs = [{"name": name} for name in artist_names]
        artists = self.mostly(artist_structs, [None, [], [None, {"name": "Fir"}]])
        track = self.mostly({"name": song, "artists": artists}, [None])
        return self.mostly({"track": track, "played_at": self.spell(play_time)}, [None])

    def pages(self, plays: list[tuple], page_sizes: list[int]) -> list[tuple]:
        pages = []
        for listener_id in sorted(set(LISTENERS)):
            listener_plays = sorted(
                (play for play in plays if play[0] == listener_id),
                key=lambda play: play[3],
            )
            cursor = 0
            while cursor < len(listener_plays):
                cursor += self.choice(page_sizes) + 1
                items = [
                    self.item(play)
                    for play in listener_plays[:cursor][::-1][: self.choice(page_sizes)]
                ]
                delay = timedelta(hours=self.choice([-1, 0, 1, 24, 25]))
                fetched_at = listener_plays[:cursor][-1][3] + delay
                pages.append(
                    (
                        listener_id,
                        2**60 + cursor,
                        fetched_at,
                        self.mostly(items, [None, items[::-1]]),
                    )
                )
        return pages

    def payloads(self, pages: list[tuple]) -> list[tuple]:
        rows = []
        for listener_id, _, fetched_at, items in self.copies(pages):
            enriched_items = items and [
                _with_track_metadata(item, len(rows) + i)
                for i, item in enumerate(items)
            ]
            body = {
                "next": {"items": 1, "a.b é": [[], [0.5, None], {}]},
                "items": enriched_items,
            }
            ensure_ascii = self.random() < 0.5
            indent = self.choice([None, 1])
            payload = json.dumps(body, ensure_ascii=ensure_ascii, indent=indent)
            rows.append(
                (
                    len(rows),
                    listener_id,
                    fetched_at,
                    self.mostly(payload, BAD_PAYLOADS, 0.5),
                )
            )
        return rows
