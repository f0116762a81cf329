"""Recognise licences by their sentences and the order of them.

See German, Manabe and Inoue, "A sentence-matching method for automatic license identification of
source code files" (ASE 2010). Everything happens within a row, in built-in functions.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions import literal
from firmlake.llm.columns import document_id, let, text_or_empty
from firmlake.llm.license_rules import CUE_PATTERN, GAP, RULES, SENTENCE_PATTERNS

Rule = tuple[str | None, Sequence[str]]

_UNKNOWN = "?"
# A closing mark, unless it is that of "v." or part of a decoration, or a line without words. Other
# line breaks only wrap a sentence.
_SENTENCE_END = r"[.!?](?<!\bv\.|[!?]{2})\s|\n[^\p{L}\p{N}\n]*+\n"
_PUNCTUATION = r"[^\p{L}\p{N}.]+|(?<!\d)\.|\.(?!\d)"


def scan_licenses(
    documents: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    cues: str = CUE_PATTERN,
) -> DataFrame:
    """The licences that each text states, anywhere in its length.

    A null or empty text states none, and repeated rows are scanned alike. Other columns are
    ignored, and no rows give no rows. The arguments are described in `license_rules`; where two
    rules fit the same sentences, the earlier wins.

    Returns:
        Per row `doc_id`, `licenses` (sorted SPDX identifiers, joined by commas), `n_licenses`,
        `status`, and `sentences` (the identifiers of the known ones in order, joined by spaces).
        The status is `licensed`, `reserved` (all rights, and no licence), `unrecognised` (licence
        sentences that fit no rule) or `none`.
    """

    def scan_of(ids: Column) -> Column:
        return F.struct(ids.alias("ids"), _match_rules(ids, rules).alias("found"))

    scan = let(
        _extract_sentence_ids(F.lower(text_or_empty()), sentences, cues), scan_of
    )
    # Unlike `struct.*`, a generator keeps later filters from repeating the scan.
    scanned = documents.select(document_id(), F.inline(F.array(scan)))
    status = f"""CASE
        WHEN size(found) > 0 THEN 'licensed'
        WHEN array_contains(ids, 'rights_reserved') THEN 'reserved'
        WHEN exists(ids, id -> id NOT IN ('{_UNKNOWN}', 'any_later', 'denial')) THEN 'unrecognised'
        ELSE 'none'
    END"""
    return scanned.selectExpr(
        "doc_id",
        "array_join(found, ',') AS licenses",
        "bigint(size(found)) AS n_licenses",
        f"{status} AS status",
        f"array_join(array_remove(ids, '{_UNKNOWN}'), ' ') AS sentences",
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Words and version numbers, singly spaced: no comment marks, quotes or British spelling."""
    words = F.regexp_replace(F.regexp_replace(sentence, _PUNCTUATION, " "), " +", " ")
    return F.replace(F.trim(words), F.lit("licenc"), F.lit("licens"))


def _extract_sentence_ids(
    text: Column, sentences: Mapping[str, str], cues: str
) -> Column:
    """The identifiers of a lower-case text's sentences in order; one sentence may hold several."""
    patterns = {
        name: f"(?<![^ ])(?:{pattern})(?![^ ])" for name, pattern in sentences.items()
    }

    def known_in(sentence: Column) -> Column:
        places = [
            F.struct(
                F.regexp_instr(sentence, F.lit(pattern)).alias("at"),
                F.lit(name).alias("id"),
            )
            for name, pattern in patterns.items()
        ]
        return F.sort_array(F.filter(F.array(*places), lambda place: place["at"] > 0))[
            "id"
        ]

    def identify(sentence: Column) -> Column:
        known = F.when(
            sentence.rlike(cues), let(_normalise_sentence(sentence), known_in)
        )
        unknown = F.array(F.lit(_UNKNOWN))
        return let(known, lambda ids: F.when(F.size(ids) > 0, ids).otherwise(unknown))

    def identify_all(lowered: Column) -> Column:
        worded = F.filter(
            F.split(lowered, _SENTENCE_END), lambda part: part.rlike(r"\p{L}")
        )
        ids = F.flatten(F.transform(worded, identify))
        return F.when(lowered.rlike(cues), ids).otherwise(F.array())

    return let(text, identify_all)


def _match_rules(ids: Column, rules: Sequence[Rule]) -> Column:
    """The sorted licences whose rules match, each rule seeing what the earlier ones left."""

    def pattern(steps: Sequence[str]) -> str:
        gap = f"(?:<{re.escape(_UNKNOWN)}>){{0,2}}"
        return "".join(gap if step == GAP else f"<{re.escape(step)}>" for step in steps)

    def state(rest: Column, found: Column) -> Column:
        return F.struct(rest.alias("rest"), found.alias("found"))

    def apply(before: Column, rule: Column) -> Column:
        after = state(
            F.regexp_replace(before["rest"], rule["steps"], F.lit("<>")),
            F.array_append(before["found"], rule["name"]),
        )
        return F.when(F.regexp_like(before["rest"], rule["steps"]), after).otherwise(
            before
        )

    table = ", ".join(
        f"struct(string({literal(name)}) AS name, {literal(pattern(steps))} AS steps)"
        for name, steps in rules
    )
    nothing = F.array().cast("array<string>")
    sequence = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    found = F.aggregate(F.expr(f"array({table})"), state(sequence, nothing), apply)[
        "found"
    ]
    names = F.sort_array(F.array_distinct(F.array_compact(found)))
    return F.when(F.exists(ids, lambda name: name != _UNKNOWN), names).otherwise(
        nothing
    )
