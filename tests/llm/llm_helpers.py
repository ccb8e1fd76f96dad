"""Plain-Python word rules shared by the tests."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_words(text: str | None) -> list[str]:
    """Words with A-Z, and nothing else, in lower case."""
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
