"""Plain form of a text for comparisons: lower case, one byte a character, words joined by one blank."""

from __future__ import annotations

import re

import numpy as np

# ASCII letters and digits and the accented letters of Latin-1 stay; all else separates words.
_LETTERS = bytes(c if chr(c).isalnum() else 32 for c in range(256))
_BETWEEN_WORDS = re.compile(r"[\W_]+")


def plain(text: str) -> bytes:
    """Characters beyond Latin-1 share 64 byte codes, so different texts may look alike; ``exact`` tells them apart."""
    text = text.lower()
    try:
        codes = text.encode("latin-1")
    except UnicodeEncodeError:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        mixed = 0xC0 | (points * np.uint32(2654435761) >> np.uint32(26))
        letters = np.fromiter(map(str.isalnum, text), bool, len(text))
        codes = np.where(points < 256, points, np.where(letters, mixed, 32)).astype(np.uint8).tobytes()
    return b" ".join(codes.translate(_LETTERS).split())


def exact(text: str) -> bytes:
    """The same words in UTF-8: equal only for texts whose letters and digits are equal."""
    if text.isascii():
        return plain(text)
    return " ".join(_BETWEEN_WORDS.split(text.lower())).strip().encode("utf-8", "surrogatepass")
