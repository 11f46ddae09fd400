"""Column expressions shared by the jobs."""

from textgraph.functions.fields import has_field_separator, leading_field, second_field
from textgraph.functions.ordering import top_k, top_k_per_group, with_position
from textgraph.functions.text import (
    BYTE_ORDER_MARK,
    WHITESPACE,
    count_char,
    drop_byte_order_mark,
    split_fields,
    split_words,
    strip_whitespace,
    word_occurrences,
)

__all__ = [
    "BYTE_ORDER_MARK",
    "WHITESPACE",
    "count_char",
    "drop_byte_order_mark",
    "has_field_separator",
    "leading_field",
    "second_field",
    "split_fields",
    "split_words",
    "strip_whitespace",
    "top_k",
    "top_k_per_group",
    "with_position",
    "word_occurrences",
]
