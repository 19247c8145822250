"""Splitting long texts into words without holding all of them at once."""

from __future__ import annotations

from collections.abc import Iterator

BLOCK_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"


def blocks(data: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Cut ``data`` after white space into pieces of about ``size`` bytes; no word is cut."""
    start = 0
    while len(data) - start > size:
        stop = start + size
        while True:
            ends = [p for p in (data.find(bytes([c]), stop, stop + size) for c in SPACES) if p >= 0]
            stop = min(ends) + 1 if ends else stop + size
            if ends or stop >= len(data):
                break
        yield data[start:stop]
        start = stop
    if start < len(data):
        yield data[start:]
