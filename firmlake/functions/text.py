"""SQL expressions for cleaning free text, codes and flags."""

import unicodedata

# Source values are padded with spaces or non-breaking spaces, given as a SQL literal and a regex.
_PADDING_CHARACTERS = "' \N{NO-BREAK SPACE}'"
PADDING_PATTERN = r"[ \xA0]*+"

_LATIN_1_CAPITALS = [chr(code_point) for code_point in range(0xC0, 0xDF)]
_UNACCENTED = {
    letter: unicodedata.normalize("NFD", letter)[0] for letter in _LATIN_1_CAPITALS
}


def trimmed(value: str) -> str:
    """Strip leading and trailing spaces, including non-breaking spaces."""
    return f"btrim({value}, {_PADDING_CHARACTERS})"


def is_present(value: str) -> str:
    """Build a predicate matching values that are non-empty after trimming."""
    return f"({trimmed(value)} != '')"


def is_blank(value: str) -> str:
    """Check whether `value` is null or empty after trimming. The result is never null."""
    return f"({is_present(value)} IS NOT TRUE)"


def required_key(value: str) -> str:
    """Trim a key and make it non-nullable, for rows already filtered with `is_present`.

    This stops joins from adding their own null filters, so Spark can reuse one scan across them.
    """
    return f"coalesce({trimmed(value)}, '')"


def zero_padded(value: str, width: int) -> str:
    """Left-pad `value` with zeros; longer values are truncated to the first `width` characters."""
    return f"lpad({value}, {width}, '0')"


def optional_code(value: str, width: int | None = None) -> str:
    """Trim a code and convert blanks to null. Pass `width` to restore missing leading zeros."""
    code = f"nullif({trimmed(value)}, '')"
    return zero_padded(code, width) if width else code


def clean_text(value: str) -> str:
    """Collapse whitespace, trim and uppercase, preserving accents. Blank values become null."""
    single_spaced = rf"regexp_replace({value}, r'[ \t\n\f\r]+', ' ')"
    return f"upper({optional_code(single_spaced)})"


def without_accents(value: str) -> str:
    """Strip accents from Latin-1 letters in text that is already uppercase."""
    return f"translate({value}, '{''.join(_UNACCENTED)}', '{''.join(_UNACCENTED.values())}')"


def digits_only(value: str) -> str:
    """Extract the digits of a code such as `56.11-2-01`, or an empty string if it has none."""
    return f"regexp_replace({value}, '[^0-9]+', '')"


def yes_flag(value: str) -> str:
    """Parse a boolean flag: true for uppercase `S`, null for null and false otherwise."""
    return f"({trimmed(value)} = 'S')"
