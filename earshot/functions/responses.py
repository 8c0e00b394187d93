"""Strict parsing of the music service's JSON poll responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot import schemas

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_response(payload: Column, item_type: str = schemas.ITEM) -> Column:
    """Parse a response into an ``items``/``error`` struct; null unless it is one JSON object.

    ``from_json`` ignores trailing content and returns partial results for truncated input. To
    detect both, the payload is wrapped in an array and followed by a sentinel, which only parses
    as the second element if the payload is a single complete value. The sentinel holds the
    payload's checksum, so a payload cannot forge it.
    """
    element_type = f"struct<items: array<{item_type}>, error: struct<status: string>, _end: string>"

    def unwrap_if_complete(values: Column) -> Column:
        return F.when(
            F.get(values, 1)["_end"] == _payload_checksum(payload), F.get(values, 0)
        )

    # transform binds the parsed value to a lambda variable, so the JSON is parsed only once.
    parsed = F.array(
        F.from_json(
            _wrap_with_sentinel(payload), f"array<{element_type}>", _STRICT_JSON
        )
    )
    return F.transform(parsed, unwrap_if_complete)[0]


def parse_any_object(payload: Column) -> Column:
    """Parse a response into a variant with all its fields; null unless it is one JSON object."""

    def unwrap_if_complete(values: Column) -> Column:
        is_complete = F.try_variant_get(
            values, "$[1]._end", "string"
        ) == _payload_checksum(payload)
        return F.when(
            is_complete & payload.rlike(r"\A\s*\{"),
            F.variant_get(values, "$[0]", "variant"),
        )

    return F.transform(
        F.array(F.try_parse_json(_wrap_with_sentinel(payload))), unwrap_if_complete
    )[0]


def response_outcome(response: Column) -> Column:
    """Classify a parsed response as ``page``, ``empty``, ``error`` or ``malformed``."""
    item_count = F.array_size(response["items"])
    return (
        F.when(item_count > 0, "page")
        .when(item_count == 0, "empty")
        .when(response["error"].isNotNull(), "error")
        .otherwise("malformed")
    )


def _wrap_with_sentinel(payload: Column) -> Column:
    return F.concat(
        F.lit("["),
        payload,
        F.lit(',{"_end":"'),
        _payload_checksum(payload),
        F.lit('"}]'),
    )


def _payload_checksum(payload: Column) -> Column:
    return F.sha2(payload, 256)
