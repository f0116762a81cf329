"""A weighted lexicon of abusive terms, matched with an Aho-Corasick automaton."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import ahocorasick

# A term ending in this wildcard is matched as a word prefix.
STEM_WILDCARD = "*"

# Common English abusive terms, weighted by how likely they are to be meant as abuse.
_ABUSIVE_TERMS = {
    1.0: "asshole*, bitch*, dumbass*, fuck*, go to hell, kill yourself, motherfuck*, scumbag*",
    0.8: "bastard*, cretin*, idiot*, imbecile*, moron*, piece of shit, scum",
    0.5: "dumb, jerk, loser*, pathetic, shut up, stupid*, worthless",
    0.3: "clown, disgusting, freak, garbage, hate you, trash, ugly",
}
# Allowlist of harmless phrases that contain an abusive term.
_EXCEPTIONS = (
    "circus clown, clown fish, dumb terminal, freak accident, freak storm, garbage collect*,"
    " garbage truck*, idiot proof, jerk chicken, knee jerk, pathetic fallacy, pond scum, soap scum,"
    " trash bag*, trash bin*, trash can, trash cans, ugly duckling"
)
# Smoothing added to every word count, so a single hit does not dominate a very short text's score.
_PADDING_WORDS = 100


def _default_term_weights() -> dict[str, float]:
    return {
        term: weight
        for weight, terms in _ABUSIVE_TERMS.items()
        for term in terms.split(", ")
    }


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and the logistic coefficients that map term density to a toxicity score.

    Attributes:
        weights: Weight of each word, phrase or stem. Terms match whole words only.
        exceptions: Allowlisted phrases; term matches inside them are ignored.
        intercept: Log odds that a text with no matches is toxic.
        slope: Increase in log odds per unit of density (weight per 100 words).
    """

    weights: Mapping[str, float] = field(default_factory=_default_term_weights)
    exceptions: tuple[str, ...] = tuple(_EXCEPTIONS.split(", "))
    intercept: float = -4.0
    slope: float = 6.0

    def matcher(
        self, normalise: Callable[[str], str]
    ) -> Callable[[str], tuple[int, float]]:
        """Build a function that returns the hit count and term density of a normalised text.

        Terms that start at the same word count as one hit with the maximum of their weights.
        """
        automaton = ahocorasick.Automaton()
        for term, weight in {**self.weights, **dict.fromkeys(self.exceptions)}.items():
            if normalise(term):
                pattern = (
                    f" {normalise(term)}{'' if term.endswith(STEM_WILDCARD) else ' '}"
                )
                automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()

        def match(normalised_text: str) -> tuple[int, float]:
            padded = f" {normalised_text} "
            # Extend each match to the end of its last word. Sort by start, exceptions first.
            sorted_matches = sorted(
                (
                    last_index - length,
                    weight is not None,
                    padded.index(" ", last_index),
                    weight,
                )
                for last_index, (length, weight) in (
                    automaton.iter(padded) if len(automaton) else ()
                )
            )
            hits: dict[int, float] = {}
            exception_end = -1
            for start, is_term, end, weight in sorted_matches:
                if not is_term:
                    exception_end = max(exception_end, end)
                elif end > exception_end:
                    hits[start] = max(weight, hits.get(start, weight))
            n_words = normalised_text.count(" ") + bool(normalised_text)
            return len(hits), 100 * sum(hits.values()) / (n_words + _PADDING_WORDS)

        return match
