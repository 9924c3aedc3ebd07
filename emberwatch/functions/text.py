"""SQL expressions for decoding, parsing and sanitizing log text."""

from __future__ import annotations

import re
from collections.abc import Sequence

WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

# Java's \s and \w match only ASCII; log patterns need their Unicode equivalents.
UNICODE_CLASSES = {
    r"\s": r"[\p{IsWhite_Space}\x1c-\x1f]",
    r"\S": r"[^\p{IsWhite_Space}\x1c-\x1f]",
    r"\w": r"[\p{L}\p{N}_]",
}

# Control characters (except tab), zero-width and bidirectional marks, line separators and the byte-order mark.
UNSAFE_CHARACTERS = r"\x00-\x08\x0a-\x1f\x7f-\x9f\x{200b}-\x{200f}\x{2028}-\x{202e}\x{2066}-\x{2069}\x{feff}"


def quote(value: str) -> str:
    """Quote ``value`` as a SQL string literal, escaping backslashes, quotes and ``${variable}`` substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def unicode_pattern(pattern: str) -> str:
    """Return a regex literal with Unicode-aware whitespace and word classes."""
    return quote(
        re.sub(r"\\.", lambda match: UNICODE_CLASSES.get(match[0], match[0]), pattern)
    )


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, {quote(WHITE_SPACE)})"


def words(text: str) -> str:
    """Split the text on whitespace into an array of words."""
    word_pattern = unicode_pattern(r"\S+")
    return f"regexp_extract_all({text}, {word_pattern}, 0)"


def extract_groups(
    text: str, pattern: str, groups: Sequence[str], separator: str
) -> str:
    """Match ``pattern`` at the start of the text and return the named capture ``groups`` as an array.

    ``regexp_extract`` would evaluate the regex once per group. This evaluates it once, joins the groups with
    ``separator`` and splits them again, so only the last of ``groups`` may contain the separator.
    Leading whitespace is skipped. Unmatched groups are empty, as are all groups if the pattern does not match.
    """
    group_indices = {
        name: index
        for index, name in enumerate(re.findall(r"\(\?<(\w+)>", pattern), start=1)
    }
    replacement = separator.join(
        f"${group_indices[name]}" if name in group_indices else "" for name in groups
    )
    full_pattern = unicode_pattern(rf"(?s)\A\s*+(?:{pattern})?.*")
    joined_groups = f"regexp_replace({text}, {full_pattern}, {quote(replacement)})"
    return f"split({joined_groups}, {quote(re.escape(separator))}, {len(groups)})"


def decode_utf8(content: str) -> str:
    """Decode bytes as UTF-8, dropping invalid bytes.

    Spark replaces invalid bytes with U+FFFD, so existing U+FFFD characters are escaped first and restored afterwards.
    """
    text = f"CAST({content} AS STRING)"
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    escaped = f"replace(replace({text}, '~', '~0'), '{replacement_char}', '~1')"
    cleaned = f"replace(make_valid_utf8({escaped}), '{replacement_char}', '')"
    restored = f"replace(replace({cleaned}, '~1', '{replacement_char}'), '~0', '~')"
    return f"IF(is_valid_utf8({text}), {text}, {restored})"


def title_case(text: str) -> str:
    """Convert each run of letters to title case: ``http5xx share`` becomes ``Http5Xx Share``."""
    run_pattern = quote(r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+")
    return f"array_join(transform(regexp_extract_all({text}, {run_pattern}, 0), run -> initcap(run)), '')"


def escape_unsafe(text: str) -> str:
    """Replace control and invisible characters with six-character Unicode escape sequences."""
    unsafe_pattern = quote(f"[{UNSAFE_CHARACTERS}]")
    segment_pattern = quote(f"[^{UNSAFE_CHARACTERS}]+|[{UNSAFE_CHARACTERS}]")
    escape_format = quote(r"\u%04X")
    # Fast path: most lines contain only printable ASCII, which is much cheaper to check.
    printable_pattern = quote(r"\A[ -~]*+\z")
    return f"""IF({text} NOT RLIKE {printable_pattern} AND {text} RLIKE {unsafe_pattern},
        array_join(transform(regexp_extract_all({text}, {segment_pattern}, 0),
                             piece -> IF(piece RLIKE {unsafe_pattern}, printf({escape_format}, ascii(piece)), piece)), ''),
        {text})"""


def map_lookup(key: str, mapping: dict[str, str] | dict[int, str], default: str) -> str:
    """Look up the key in ``mapping``, returning ``default`` for a missing or null key."""
    cases = " ".join(
        f"WHEN {quote(map_key) if isinstance(map_key, str) else map_key} THEN {quote(value)}"
        for map_key, value in mapping.items()
    )
    return f"CASE {key} {cases} ELSE {quote(default)} END"
