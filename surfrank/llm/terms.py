"""Splits UTF-8 texts into lower-case terms, whatever their length.

Every byte beyond ASCII belongs to a term, so cutting at ASCII bytes never splits a character.
"""

from __future__ import annotations

from collections.abc import Iterator

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"
PIECE = 1 << 20


def term_table(members: bytes) -> bytes:
    """Byte table that keeps ``members`` and non-ASCII bytes, lower-cases A-Z and blanks the rest."""
    kept = {*members, *range(0x80, 0x100)}
    return bytes(c + 32 if 65 <= c <= 90 else c if c in kept else 32 for c in range(256))


def term_lists(data: bytes | None, table: bytes) -> Iterator[list[bytes]]:
    """The terms of ``data`` in order, in lists of about a million bytes each, so that long texts fit."""
    start, end = 0, len(data or b"")
    while start < end:
        stop = start + PIECE
        if stop < end:
            piece = data[start:stop].translate(table)
            cut = piece.rfind(b" ")
            while cut < 0 and stop < end:  # a single term longer than a piece
                more = data[stop : stop + PIECE].translate(table)
                at = more.find(b" ")
                cut = len(piece) + at if at >= 0 else -1
                piece, stop = piece + more, stop + len(more)
            piece = piece[:cut] if cut >= 0 else piece
        else:
            piece = data[start:].translate(table)
        yield piece.split()
        start += max(len(piece), 1)
