"""Splitting text into normalised words, quickly."""

import re

#: Letters, digits and everything outside ASCII belong to words.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8, with A-Z lower-cased; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE).split()


def word_places(text: str) -> list[tuple[int, int]]:
    """Code-point offsets (start, end) of the same words in ``text``."""
    return [m.span() for m in WORD.finditer(text.translate(_LOWER))]


_LOWER = {c: c + 32 for c in range(65, 91)}
