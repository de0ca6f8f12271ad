"""Splitting long byte strings into words without holding all words of a text at once."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes whose words are held at once.
PART = 1 << 20


def words_in_parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text``, in lists; words are parted by spaces only."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PART)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end
