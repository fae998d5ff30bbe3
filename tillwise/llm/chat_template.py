"""Render and parse conversation turns with the chat template.

A turn consists of its role's opening marker, its text, a closing marker and a newline. Markers inside the text are
escaped by inserting a backslash after their first character; already escaped markers get one more backslash. All other
text is unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Opening and closing markers for each role.
ROLE_MARKERS = {
    SYSTEM: ("<<SYS>>", "<</SYS>>"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}

# Markers for any other role: before the role name, between the name and the text, and after the text.
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/SAYS]")

CONTROL_STRINGS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_ROLE_MARKERS,
)

_ESCAPE_POSITION_PATTERN = "|".join(
    rf"(?<={re.escape(marker[0])})(?=\\*+{re.escape(marker[1:])})"
    for marker in CONTROL_STRINGS
)
_CLOSING_MARKER_PATTERN = "|".join(
    re.escape(markers[-1])
    for markers in (*ROLE_MARKERS.values(), FALLBACK_ROLE_MARKERS)
)


def escape_markers(text: Column) -> Column:
    """Escape every control string in the text."""
    return regexp_replace(text, rf"([<\[])(?:{_ESCAPE_POSITION_PATTERN})", r"$1\\")


def unescape_markers(text: Column) -> Column:
    """Reverse the escaping applied by ``escape_markers``."""
    return regexp_replace(text, rf"([<\[])(?:{_ESCAPE_POSITION_PATTERN})\\", "$1")


def turn_prefix(role: Column) -> Column:
    """Return the prefix that opens a turn for the given role."""
    fallback = concat(
        lit(FALLBACK_ROLE_MARKERS[0]),
        escape_markers(role),
        lit(FALLBACK_ROLE_MARKERS[1]),
    )
    return coalesce(
        *(when(role == name, markers[0]) for name, markers in ROLE_MARKERS.items()),
        fallback,
    )


def turn_suffix(role: Column) -> Column:
    """Return the role's closing marker followed by a newline."""
    marker = coalesce(
        *(when(role == name, markers[1]) for name, markers in ROLE_MARKERS.items()),
        lit(FALLBACK_ROLE_MARKERS[2]),
    )
    return concat(marker, lit("\n"))


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn as its prefix, escaped text and suffix."""
    return concat(turn_prefix(role), escape_markers(text), turn_suffix(role))


def parse_turns(rendered_text: Column) -> Column:
    """Parse concatenated ``render_turn`` output into an array of structs with ``role`` and ``text``."""

    def parse_turn(segment: Column) -> Column:
        def extract_text(prefix: Column) -> Column:
            return unescape_markers(substr(segment, length(prefix) + 1)).alias("text")

        known_role_cases = (
            when(
                segment.startswith(marker),
                struct(lit(role).alias("role"), extract_text(lit(marker))),
            )
            for role, (marker, _) in ROLE_MARKERS.items()
        )
        header = substring_index(segment, FALLBACK_ROLE_MARKERS[1], 1)
        role_name = unescape_markers(
            substr(header, lit(len(FALLBACK_ROLE_MARKERS[0]) + 1))
        ).alias("role")
        return coalesce(
            *known_role_cases,
            struct(
                role_name, extract_text(concat(header, lit(FALLBACK_ROLE_MARKERS[1])))
            ),
        )

    return transform(
        array_remove(split(rendered_text, f"(?:{_CLOSING_MARKER_PATTERN})\n"), ""),
        parse_turn,
    )
