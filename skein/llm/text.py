"""Byte-level text helpers shared by the operators of this package.

Texts travel as Arrow columns and are handled as UTF-8 bytes.  ``bytes.split``
cuts at exactly the six ASCII white-space characters, so it yields the words
``[^\\x20\\x09-\\x0D]+`` without a regular expression.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

WHITE = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))


def as_bytes(column: pa.Array, at_once: int = 256) -> Iterator[bytes]:
    """The texts of a string column as UTF-8 bytes, few at a time; a null text is empty."""
    for start in range(0, len(column), at_once):
        for value in column.slice(start, at_once).cast(pa.binary()).to_pylist():
            yield value or b""


def code_points(text: bytes) -> int:
    """Number of characters in UTF-8 ``text``."""
    return len(text.translate(None, CONTINUATION))


def word_characters(text: bytes) -> int:
    """Number of characters that are not ASCII white space."""
    return len(text.translate(None, CONTINUATION + WHITE))
