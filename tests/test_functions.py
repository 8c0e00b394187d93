"""Column function tests on hand-written inputs. Corrupt text and addresses are synthetic."""

import base64
import email
import email.policy
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earshot.functions import csv_records, mail, names, responses, times, titles
from tests.awkward import BAD_PAYLOADS, BAD_TIMES
from tests.builders import make_df

pytestmark = pytest.mark.usefixtures("spark")


def apply(column_fn, values, data_type="string") -> list:
    result_df = make_df(f"value {data_type}", [(value,) for value in values]).select(
        column_fn(F.col("value"))
    )
    return result_df.toArrow().column(0).to_pylist()


def test_equivalent_timestamp_strings_parse_to_same_instant():
    timestamps = [
        "2024-01-25T18:04:09.1Z",
        "2024-01-25T18:04:09.100000Z",
        "2024-01-25T20:04:09.100+02",
        "2024-01-25T00:04:09.10-18:00",
    ]
    assert set(apply(times.instant, timestamps)) == {
        datetime(2024, 1, 25, 18, 4, 9, 100000, UTC)
    }


def test_invalid_timestamps_parse_to_null():
    assert set(apply(times.instant, [*BAD_TIMES, "0000-01-01T00:00:00Z"])) == {None}


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.datetimes(datetime(1600, 1, 1), datetime(9000, 1, 1)),
        min_size=20,
        max_size=40,
    ),
    st.integers(-1080, 1080),
)
def test_calendar_functions_match_python_datetime(local_times, offset):
    aware_times = [
        time.replace(tzinfo=timezone(timedelta(minutes=offset))) for time in local_times
    ]

    def extract_calendar_fields(text):
        extractors = (times.utc_text, times.utc_date, times.utc_hour, times.week_start)
        return F.struct(*(extract(times.instant(text)) for extract in extractors))

    actual = apply(extract_calendar_fields, [time.isoformat() for time in aware_times])
    for fields, time in zip(
        actual, (time.astimezone(UTC) for time in aware_times), strict=True
    ):
        monday = time.date() - timedelta(days=time.weekday())
        text = f"{time:%Y-%m-%dT%H:%M:%S.%fZ}"
        assert [*fields.values()] == [text, time.date(), time.hour, monday]


def test_written_date_ignores_time_and_offset():
    texts = [
        "2024-01-30T23:00:00-05:00",
        "2024-01-30T1",
        "2024-02-30T10:00:00Z",
        "2024-1-3",
        None,
    ]
    assert apply(times.written_date, texts) == [date(2024, 1, 30)] * 2 + [None] * 3


def test_csv_records_are_parsed_strictly():
    def parse_fields(record):
        return F.transform(csv_records.split_record(record, 3), csv_records.field_value)

    cases = {
        ' a ,"b,""c""\n",\\': [" a ", 'b,"c"\n', "\\"],
        ',"",null': [None, None, "null"],
        '"' + '""' * 50_000 + '",,': ['"' * 50_000, None, None],
        **dict.fromkeys(
            ["a,b", "a,b,c,d", 'a,b,"c', 'a,b"b,c', '"a"a,b,c', "a,b,c\n", None]
        ),
    }
    assert apply(parse_fields, cases) == list(cases.values())


def test_responses_are_classified():
    def classify(payload):
        return responses.response_outcome(responses.parse_response(payload, "string"))

    cases = {
        **dict.fromkeys(BAD_PAYLOADS, "malformed"),
        '{"error":{"status":401}}': "error",
        '{"error":{}}': "error",
        ' {"error":{},"items":[]}\n': "empty",
        '{"error":"text","items":[null,1]}': "page",
    }
    assert apply(classify, cases) == list(cases.values())


def test_name_normalization_preserves_accents_and_non_ascii_whitespace():
    cases = {
        " DÉJÀ \t\r\n Vu\n": "déjà vu",
        "a\u00a0b": "a\u00a0b",
        "\t": "",
        None: None,
    }
    cases["De\u0301ja\u0300"] = "déjà"
    assert apply(names.folded, cases) == list(cases.values())


def test_only_version_suffixes_are_stripped_from_titles():
    versions = {
        "Rain - Live": ("Rain", "live"),
        "Rain (LIVE at the Hall) ": ("Rain", "live"),
        "Rain [Birch Remix]": ("Rain", "remix"),
        "Rain (Acoustic Version)": ("Rain", "acoustic"),
        "Rain - 2011 Remaster": ("Rain", "reissue"),
        "Rain – Radio Edit": ("Rain", "edit"),
        "Rain (Remix) - Live": ("Rain", "live"),
        "Rain - Live - Live (Remix)": ("Rain", "remix"),
        "Rain (Part 2) (Acoustic)": ("Rain (Part 2)", "acoustic"),
        "Rain - Again - Club Mix": ("Rain - Again", "remix"),
    }
    originals = ["Live", "Long Live", "Rain (Part 2)", "Rain (Live Forever)", "A-Live"]
    originals += [" (Remix)", ""]
    cases = {**versions, **{title: (title, "original") for title in originals}}
    assert [tuple(row.values()) for row in apply(titles.split_version, cases)] == [
        *cases.values()
    ]


def test_addresses_allowing_header_injection_are_rejected():
    addresses = [
        " A@mail.example ",
        "  ",
        None,
        "a@x.example\nBcc: b@x.example",
        "a@x.example\r",
    ]
    assert apply(mail.usable_address, addresses) == [
        "A@mail.example",
        None,
        None,
        None,
        None,
    ]


def test_message_encoding_round_trips():
    body = "ARTISTS\n1. 🌙 " + "ü?>~" * 900
    subject = "Déjà vu " * 20 + "again"
    recipient = F.lit("a@mail.example")
    sender = "Zoë <b@mail.example>"
    (encoded,) = apply(
        lambda text: mail.encode_message(recipient, sender, subject, text), [body]
    )
    assert not set(encoded) & set("+/\r\n")
    mime_bytes = base64.urlsafe_b64decode(encoded)
    assert mime_bytes.isascii() and max(map(len, mime_bytes.split(b"\r\n"))) <= 78
    message = email.message_from_bytes(mime_bytes, policy=email.policy.default)
    headers = [message[name] for name in ("To", "From", "Subject")]
    assert headers == ["a@mail.example", sender, subject]
    assert message.get_content() == body


def test_header_injection_in_subject_is_rejected():
    with pytest.raises(ValueError):
        mail.encode_message(
            F.lit("a"), "b@mail.example", "Hi\nBcc: c@mail.example", F.lit("")
        )
