"""SQL expressions for registry keys and classification codes."""

from collections.abc import Mapping

from firmlake.domains import ACTIVITY_SECTIONS, UNKNOWN_LABEL
from firmlake.functions.sql import literal
from firmlake.functions.text import trimmed, zero_padded

COMPANY_KEY_WIDTH = 8
ACTIVITY_CODE_WIDTH = 7
LEGAL_FORM_WIDTH = 4

# Prefix length of the activity code at each ancestor level.
_ANCESTOR_WIDTHS = {"cod_classe": 5, "cod_grupo": 3, "cod_divisao": 2}

_SECTION_OF_DIVISION = {
    division: section
    for section, (first, last, _) in ACTIVITY_SECTIONS.items()
    for division in range(first, last + 1)
}


def padded_company_key(company_key: str) -> str:
    """Trim and zero-pad a company key to match the prefix of its site keys."""
    return zero_padded(trimmed(company_key), COMPANY_KEY_WIDTH)


def site_key(company_key: str, site_number: str, check_digits: str) -> str:
    """Build the 14-character site key; null if any part is null. Check digits are not validated."""
    site_number = zero_padded(trimmed(site_number), 4)
    check_digits = zero_padded(trimmed(check_digits), 2)
    return f"concat({padded_company_key(company_key)}, {site_number}, {check_digits})"


def label(code: str, labels: Mapping[str, str], default: str = UNKNOWN_LABEL) -> str:
    """Map a standardised `code` to its label, using `default` for unknown and null codes."""
    map_entries = ", ".join(
        f"{literal(key)}, {literal(text)}" for key, text in labels.items()
    )
    return f"coalesce(try_element_at(map({map_entries}), {code}), {literal(default)})"


def activity_section(code: str) -> str:
    """Return the section letter of an activity code, or null if its division has no section."""
    sections_by_division = ", ".join(
        literal(_SECTION_OF_DIVISION.get(i)) for i in range(100)
    )
    division = f"CAST(nullif(regexp_extract({code}, '^[0-9]{{2}}', 0), '') AS INT)"
    return f"get(array({sections_by_division}), {division})"


def activity_ancestors(code: str) -> dict[str, str]:
    """Return the class, group, division and section of an activity code, keyed by column name."""
    prefixes = {
        name: f"substring({code}, 1, {width})"
        for name, width in _ANCESTOR_WIDTHS.items()
    }
    return {**prefixes, "cod_secao": activity_section(code)}


def legal_category(code: str) -> str:
    """Extract the category (first digit) from a legal form code."""
    return f"substring({code}, 1, 1)"
