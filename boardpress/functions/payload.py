"""Embed and extract page payloads: base64-encoded CSV that replaces a marker in the template."""

from __future__ import annotations

import string
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from boardpress.functions.findings import all_matching_codes

# Template placeholders for the data and build id, the build id format, and the script call that wraps
# the payload in a rendered page, both as components (for searching in ranges) and as a full pattern.
DATA_MARKER = "__BAKED_CSV__"
BUILD_ID_MARKER = "__BUILD_ID__"
BUILD_ID_FORMAT = "%Y%m%d-%H%M%S"
BUILD_ID_PATTERN = "[0-9]{8}-[0-9]{6}"
PAYLOAD_OPENING, PAYLOAD_CLOSING = "})('", "')"
BASE64_LETTERS = "A-Za-z0-9+/="
MIN_PAYLOAD_LETTERS = 40
PAYLOAD_PATTERN = r"\}\)\('([A-Za-z0-9+/=]{40,})'\)"

# Markers checked by a page audit: the placeholders should be absent and a script tag present.
SCRIPT_TAG = "<script"
PAGE_MARKERS = (DATA_MARKER, BUILD_ID_MARKER, SCRIPT_TAG)


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def format_build_id(built_at: datetime) -> str:
    """Format a build time as a build id. Ids sort chronologically."""
    return to_utc(built_at).strftime(BUILD_ID_FORMAT)


def encode_payload(text: Column) -> Column:
    """Encode UTF-8 text as padded base64, removing the line breaks that Spark inserts."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"))


def render_template(template: Column, payload: Column, build_id: Column) -> Column:
    """Replace a template's markers with the payload and build id."""
    return F.replace(
        F.replace(template, F.lit(DATA_MARKER), payload),
        F.lit(BUILD_ID_MARKER),
        build_id,
    )


def find_markers(html: Column) -> Column:
    """Return an array of the ``PAGE_MARKERS`` found in the HTML."""
    return all_matching_codes(
        {marker: html.contains(marker) for marker in PAGE_MARKERS}
    )


def expand_base64_ranges(pattern: str) -> str:
    """Expand the base64 character ranges in a regex, so Java uses a lookup instead of testing each range."""
    return pattern.replace("A-Za-z0-9", string.ascii_letters + string.digits)


def extract_payload(html: Column) -> Column:
    """Return a page's first payload, or an empty string if it has none."""
    return F.regexp_extract(html, expand_base64_ranges(PAYLOAD_PATTERN), 1)


def strict_unbase64(payload: Column) -> Column:
    """Decode base64 characters to bytes. Return null if the input is empty or incorrectly padded."""
    size = F.octet_length(payload)
    padding = size - F.octet_length(F.substring_index(payload, "=", 1))
    has_valid_padding = (
        (size > 0)
        & (size % 4 == 0)
        & (padding <= 1 + payload.endswith("==").cast("int"))
    )
    return F.when(has_valid_padding, F.unbase64(payload))


def decode_payload(payload: Column) -> Column:
    """Decode a page's payload to text. Return null unless it is correctly padded base64 of valid UTF-8."""
    return F.try_validate_utf8(strict_unbase64(payload).cast("string"))
