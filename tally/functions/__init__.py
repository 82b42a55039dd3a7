"""Column expressions shared by the operators and jobs."""

from tally.functions.json import (
    is_one_object,
    json_fields,
    json_integer,
    json_kind,
    json_number,
    json_string,
    mark_strings,
    parse_json_object,
    signed_int_text,
    timestamp_text,
)
from tally.functions.text import LINE_END, WORD_SEPARATORS, blank, lines_of, words_of
from tally.functions.time import utc_day

__all__ = [
    "LINE_END",
    "WORD_SEPARATORS",
    "blank",
    "is_one_object",
    "json_fields",
    "json_integer",
    "json_kind",
    "json_number",
    "json_string",
    "lines_of",
    "mark_strings",
    "parse_json_object",
    "signed_int_text",
    "timestamp_text",
    "utc_day",
    "words_of",
]
