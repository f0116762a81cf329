"""Normalise obfuscated spellings that would evade word list matching."""

import re
import unicodedata
from functools import cache

import numpy as np

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Maps leetspeak digits and symbols to the letters they represent.
_SUBSTITUTES = str.maketrans("01345789@$!|", "oieastbgasil")
_SUBSTITUTE_RUN = re.compile(r"[0-9@$!|][0-9@$!|]*")
_MAX_SYMBOL_RUN = 2
_INVISIBLE = 0
_SPACE = ord(" ")


class TextNormaliser:
    """Normalises text to lowercase words separated by single spaces.

    Homoglyphs, full-width and styled letters are folded to plain Latin, invisible characters are
    removed, and leetspeak within words is decoded. Standalone numbers are preserved. Accents are
    also preserved, because they distinguish words.
    """

    def __call__(self, text: str) -> str:
        text = _SUBSTITUTE_RUN.sub(
            _decode_leetspeak, unicodedata.normalize("NFC", text)
        )
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        table = _build_folding_table()
        folded = np.where(
            code_points < len(table), table.take(code_points, mode="clip"), code_points
        )
        folded = folded[folded != _INVISIBLE]
        is_word_char = folded != _SPACE
        return (
            folded[1:][is_word_char[1:] | is_word_char[:-1]][:-1]
            .tobytes()
            .decode("utf-32-le")
        )


@cache
def _build_folding_table() -> np.ndarray:
    """Build the code point folding table once per process, keeping it out of the query plan."""
    homoglyph_map = {
        glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
    }
    return np.fromiter(
        (
            _fold_character(chr(code_point), homoglyph_map)
            for code_point in range(0x20000)
        ),
        np.uint32,
    )


def _fold_character(char: str, homoglyph_map: dict[str, str]) -> int:
    if unicodedata.category(char) == "Cf":
        return _INVISIBLE
    normalised = unicodedata.normalize("NFKC", char)
    folded = (
        homoglyph_map.get(char)
        or (normalised if len(normalised) == 1 else char).lower()[0]
    )
    return ord(folded) if unicodedata.category(folded)[0] in "LMN" else _SPACE


def _decode_leetspeak(run: re.Match) -> str:
    """Decode all substitutes inside a word, but only digits and a few `$` or `@` at its edges."""
    has_letter_before = run.string[max(run.start() - 1, 0) : run.start()].isalpha()
    has_letter_after = run.string[run.end() : run.end() + 1].isalpha()
    if has_letter_before and has_letter_after:
        return run[0].translate(_SUBSTITUTES)
    stripped = run[0].strip("!|")
    if (
        not (has_letter_before or has_letter_after)
        or stripped.count("$") + stripped.count("@") > _MAX_SYMBOL_RUN
    ):
        stripped = stripped.strip("$@") if has_letter_before or has_letter_after else ""
    return run[0].replace(stripped, stripped.translate(_SUBSTITUTES), 1)
