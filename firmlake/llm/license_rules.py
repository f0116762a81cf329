"""Licence sentence patterns and the rules that map sentence sequences to licences."""

_GNU_FAMILIES = {
    "GPL": (r"(?:gnu general public license|(?<!affero |lesser )gpl)", ("2", "3")),
    "LGPL": (
        r"(?:(?:lesser|library) general public license|lesser gpl|lgpl)",
        ("2", "2.1", "3"),
    ),
    "AGPL": (r"(?:affero general public license|affero gpl|agpl)", ("3",)),
}
_CREATIVE_COMMONS_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CREATIVE_COMMONS_KINDS = ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
_CREATIVE_COMMONS_VERSIONS = ("2", "2.5", "3", "4")

# Matches wording that declares a licence applies, as opposed to merely mentioning it.
_APPLICABILITY_PATTERN = (
    r"(?:under|subject to|governed by|covered by|(?<!public )license|spdx license identifier)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)?(?: gnu)??"
)


def _version_pattern(version: str) -> str:
    escaped_version = version.replace(".", r"\.")
    return rf" ?(?:version |v ?)?{escaped_version}(?:\.0)?"


def _format_spdx_id(name: str, version: str) -> str:
    return f"{name}-{version}" if "." in version else f"{name}-{version}.0"


_GNU = {
    _format_spdx_id(family, version): (
        rf"{name}(?: as published by the free software foundation)?(?: either)?{_version_pattern(version)}"
    )
    for family, (name, versions) in _GNU_FAMILIES.items()
    for version in versions
}
_CREATIVE_COMMONS = {
    _format_spdx_id("-".join(["CC-BY", *terms]), version): " ".join(
        [
            "(?:cc by|creative commons attribution)",
            *map(_CREATIVE_COMMONS_TERMS.get, terms),
        ]
    )
    + f"(?: license)?{_version_pattern(version)}"
    for terms in _CREATIVE_COMMONS_KINDS
    for version in _CREATIVE_COMMONS_VERSIONS
}
_OTHER_NAMES = {
    "MIT": r"mit(?: license|$)",
    "Apache-2.0": rf"apache(?: software)?(?: license)?{_version_pattern('2')}",
    "MPL-2.0": rf"(?:mozilla public license|mpl){_version_pattern('2')}",
    "EPL-2.0": rf"(?:eclipse public license|epl){_version_pattern('2')}",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|new bsd)",
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "ISC": r"isc(?: license|$)",
    "CC0-1.0": r"cc0",
    "Unlicense": r"unlicense",
}

# Regexes for normalised sentences, keyed by sentence ID. The phrases come from the licence texts.
SENTENCE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "this permission notice(?: including the next paragraph)? shall be included",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "isc_notice": "this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the(?: above)? copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the(?: above)? copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "unencumbered": "free and unencumbered software released into the public domain",
    "as_is": "software is provided(?: by(?: [^ ]+){1,12}?)? as is",
    "any_later": "(?:or(?: at your option)? any later version|or later)",
    "denial": "(?:not|never|no longer)(?: be| been)? (?:licensed|released|available|covered)",
    "rights_reserved": "all rights reserved",
    **{
        f"under_{name}": f"{_APPLICABILITY_PATTERN} {pattern}"
        for name, pattern in (_GNU | _CREATIVE_COMMONS | _OTHER_NAMES).items()
    },
}

# Prefilter: every known sentence contains one of these keywords, so texts and sentences without
# any can be skipped.
CUE_PATTERN = (
    "licen[cs]|under|subject|governed|covered|permission|redistribution|software|altered|later"
    "|released|available|reserved"
)

# Wildcard that matches up to two unrecognised sentences.
GAP = "..."

# Each rule pairs a licence (None for no licence) with an ordered sequence of sentence IDs. Earlier
# rules consume the sentences they match, so a longer licence must precede any that it contains.
RULES = (
    *(
        (None, ("denial", name))
        for name in SENTENCE_PATTERNS
        if name.startswith("under_")
    ),
    ("BSD-4-Clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising")),
    ("BSD-3-Clause", ("bsd_grant", "bsd_source", "bsd_binary", GAP, "bsd_endorsement")),
    ("BSD-2-Clause", ("bsd_grant", "bsd_source", "bsd_binary")),
    ("MIT", ("mit_grant", GAP, "mit_notice")),
    ("MIT-0", ("mit_grant", "as_is")),
    ("ISC", ("isc_grant", "isc_notice")),
    ("0BSD", ("isc_grant", "as_is")),
    ("Zlib", ("zlib_grant", "zlib_origin", GAP, "zlib_altered")),
    ("Unlicense", ("unencumbered",)),
    *((f"{name}-or-later", (f"under_{name}", "any_later")) for name in _GNU),
    *((f"{name}-only", (f"under_{name}",)) for name in _GNU),
    *((name, (f"under_{name}",)) for name in _CREATIVE_COMMONS | _OTHER_NAMES),
)
