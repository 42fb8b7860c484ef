"""Read files of any size in chunks and split them into independently parseable parts.

This code runs inside tasks. It only finds split boundaries and reads bytes; Spark decodes and parses the parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa

# Read size and approximate split size, in bytes. Does not affect results.
CHUNK_BYTES = 8 << 20

_END_OF_FILLED_LINE = re.compile(rb"[^\r\n]\r?\n")
_PLACEHOLDER_HEADER = b"-\n"


def chunk_bytes() -> int:
    """Return the chunk size in bytes."""
    return CHUNK_BYTES


@dataclass(frozen=True)
class OpenFile:
    """A file opened for random-access reads."""

    stream: pa.NativeFile
    size: int
    modified_at: datetime | None = None

    def read(self, start: int, stop: int) -> bytes:
        """Read the bytes in ``[start, stop)``, stopping early at EOF."""
        n_bytes = min(stop, self.size) - start
        return self.stream.read_at(n_bytes, start) if n_bytes > 0 else b""

    def chunks(self, start: int = 0, stop: int | None = None) -> Iterator[bytes]:
        """Iterate over a byte range in chunks."""
        stop = self.size if stop is None else stop
        return (
            self.read(offset, min(offset + CHUNK_BYTES, stop))
            for offset in range(start, stop, CHUNK_BYTES)
        )

    def search(
        self, pattern: re.Pattern[bytes], start: int, max_match_length: int
    ) -> tuple[int, int]:
        """Return the span of the first match at or after ``start``, or an empty span at EOF if there is none.

        Matches must not exceed ``max_match_length`` bytes. Reads start small because most matches are nearby.
        """
        window_size = min(CHUNK_BYTES, 1 << 14)
        while start < self.size:
            match = pattern.search(
                self.read(start, start + window_size + max_match_length)
            )
            if match and match.start() < window_size:
                return start + match.start(), start + match.end()
            start = start + window_size
            window_size = min(CHUNK_BYTES, 8 * window_size)
        return self.size, self.size


def line_piece(file: OpenFile, start: int, stop: int) -> bytes | None:
    """Return the complete lines assigned to a byte range as a standalone file, or None if there are none.

    Splits fall after a non-empty line, so stripping a chunk's leading and trailing newlines loses no data.
    Every chunk after the first gets a placeholder header, because merging drops all but the first header.
    """
    _, aligned_stop = file.search(_END_OF_FILLED_LINE, stop, 3)
    if start == 0:
        return file.read(0, aligned_stop)
    _, aligned_start = file.search(_END_OF_FILLED_LINE, start, 3)
    return (
        _PLACEHOLDER_HEADER + file.read(aligned_start, aligned_stop)
        if aligned_start < aligned_stop
        else None
    )
