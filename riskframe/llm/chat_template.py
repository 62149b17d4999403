"""Chat turn markers, and escaping to prevent marker injection.

A control string inside a text is escaped by inserting a backslash after its first character, even
if backslashes are already there, so removing one restores the original. Other text is unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Opening and closing markers for each role.
MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}

# Any other role is named explicitly: [ROLE]tool[TEXT]...[/ROLE]
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_ROLE = "[/ROLE]"

CONTROL_STRINGS = (
    *(marker for pair in MARKERS.values() for marker in pair),
    _ROLE,
    _TEXT,
    _END_ROLE,
)


def _regex_alternation(strings) -> str:
    return "|".join(map(re.escape, strings))


_CONTROL_PREFIX_PATTERN = r"([<\[])"
_CONTROL_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*+(?:{_regex_alternation(marker[1:] for marker in CONTROL_STRINGS)}))"
)
_CLOSING_MARKER_PATTERN = _regex_alternation(
    [*(closer for _, closer in MARKERS.values()), _END_ROLE]
)
_OPENING_MARKER_PATTERN = _regex_alternation(opener for opener, _ in MARKERS.values())
_TURN_START_PATTERN = (
    rf"(?s)\A(?:{_OPENING_MARKER_PATTERN}|{re.escape(_ROLE)}(.*?){re.escape(_TEXT)})"
)


def escape(text: Column) -> Column:
    return F.regexp_replace(
        text, _CONTROL_PREFIX_PATTERN + _CONTROL_SUFFIX_LOOKAHEAD, r"$1\\"
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(
        text, _CONTROL_PREFIX_PATTERN + r"\\" + _CONTROL_SUFFIX_LOOKAHEAD, "$1"
    )


def opening_marker(role: Column) -> Column:
    role_cases = [F.when(role == name, opener) for name, (opener, _) in MARKERS.items()]
    return F.coalesce(*role_cases, F.concat(F.lit(_ROLE), escape(role), F.lit(_TEXT)))


def closing_marker(role: Column) -> Column:
    role_cases = [F.when(role == name, closer) for name, (_, closer) in MARKERS.items()]
    return F.coalesce(*role_cases, F.lit(_END_ROLE))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with its `role` and original `text`."""

    def parse_turn(segment: Column) -> Column:
        role_cases = [
            F.when(segment.startswith(opener), name)
            for name, (opener, _) in MARKERS.items()
        ]
        return F.struct(
            F.coalesce(
                *role_cases, unescape(F.regexp_extract(segment, _TURN_START_PATTERN, 1))
            ).alias("role"),
            unescape(F.regexp_replace(segment, _TURN_START_PATTERN, "")).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, _CLOSING_MARKER_PATTERN), ""), parse_turn
    )
