"""Address validation and encoding for plain-text e-mail."""

from email import policy

from pyspark.sql import Column
from pyspark.sql import functions as F

_CRLF = "\r\n"
_BASE64_LINE_LENGTH = 76


def usable_address(recipient: Column) -> Column:
    """Trim an address. Return null if it is blank or has a line break (header injection risk)."""
    address = F.trim(recipient)
    return F.when((address != "") & ~address.rlike(r"[\r\n]"), address)


def encode_message(
    recipient: Column, sender: str, subject: str, body: Column
) -> Column:
    """Encode a complete UTF-8 message as padded URL-safe base64, as mail services expect.

    The body is itself base64-encoded, so titles of any length or script stay within e-mail line
    length limits.
    """
    message = F.concat(
        F.lit("To: "),
        recipient,
        F.lit(_CRLF + _build_common_headers(sender, subject) + _CRLF),
        F.regexp_replace(
            _encode_base64(body), f"(.{{1,{_BASE64_LINE_LENGTH}}})", "$1" + _CRLF
        ),
    )
    return F.replace(
        F.replace(_encode_base64(message), F.lit("+"), F.lit("-")),
        F.lit("/"),
        F.lit("_"),
    )


def _encode_base64(text: Column) -> Column:
    return F.replace(F.base64(text.cast("binary")), F.lit(_CRLF), F.lit(""))


def _build_common_headers(sender: str, subject: str) -> str:
    """Build the headers shared by all messages in a run. Values with line breaks are rejected."""
    headers = {
        "From": sender,
        "Subject": subject,
        "MIME-Version": "1.0",
        "Content-Type": 'text/plain; charset="utf-8"',
        "Content-Transfer-Encoding": "base64",
    }
    return "".join(
        policy.SMTP.fold(*policy.SMTP.header_store_parse(name, value))
        for name, value in headers.items()
    )
