"""Column expressions shared by readers and operators."""

from tablewise.functions.text import (
    DECIMAL_NUMBER,
    WHITESPACE,
    has_text,
    read_number,
    strip_leading_ws,
    strip_ws,
)

__all__ = [
    "DECIMAL_NUMBER",
    "WHITESPACE",
    "has_text",
    "read_number",
    "strip_leading_ws",
    "strip_ws",
]
