"""Expressions for string cleaning and strict numeric parsing."""

from string import ascii_lowercase, ascii_uppercase

from skyloom.functions.sql import literal

# Unicode whitespace characters, including tabs and no-break spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex patterns for the same whitespace characters and for numbers in ASCII digits.
SPACE = r"\p{IsWhite_Space}"
UNSIGNED = r"[0-9]+"
SIGNED = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)"


def matches(text: str, pattern: str) -> str:
    """Check whether `text` fully matches `pattern`."""
    return f"({text} rlike {literal(rf'\A(?:{pattern})\z')})"


def extract_or_null(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match of `pattern`; null if unmatched or empty."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, {group}), '')"


def trim_to_null(text: str, keep_indent: bool = False) -> str:
    """Trim whitespace from `text` (trailing only if `keep_indent`); null if the result is empty."""
    trim_mode = "trailing" if keep_indent else "both"
    return f"nullif(trim({trim_mode} {literal(WHITE_SPACE)} from {text}), '')"


def is_blank(text: str) -> str:
    """Check whether `text` is empty or only whitespace; null for null input."""
    return matches(text, f"{SPACE}*+")


def collapse_whitespace(text: str) -> str:
    """Replace each run of whitespace, including line breaks, with one space and trim the result."""
    return f"trim(regexp_replace({text}, {literal(f'{SPACE}+')}, ' '))"


def ascii_lower(text: str) -> str:
    """Lowercase the ASCII letters in `text`. Unlike `lower`, this loads no Unicode tables."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def split_on_whitespace(text: str) -> str:
    """Split `text` on whitespace into an array of non-empty tokens."""
    return f"regexp_extract_all({text}, {literal(f'[^{SPACE}]+')}, 0)"


def parse_unsigned_int(text: str, max_digits: int = 18) -> str:
    """Parse a string of up to `max_digits` ASCII digits as a bigint; null for any other input."""
    return f"cast({extract_or_null(text, rf'\A([0-9]{{1,{max_digits}}})\z')} as bigint)"


def after_prefix(text: str, prefix: str) -> str:
    """Strip `prefix` from `text`; null if `text` does not start with it."""
    return f"if(startswith({text}, {literal(prefix)}), substring({text}, {len(prefix) + 1}), null)"
