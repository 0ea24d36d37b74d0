"""Match a weighted lexicon with Aho-Corasick against text normalized to remove obfuscation."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

# Cyrillic, Greek and other letters that look like each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "ВвЬьΒβʙ",
    "c": "сСϲϹᴄ",
    "d": "ԁđᴅ",
    "e": "еЕεΕєᴇ",
    "g": "ɡɢ",
    "h": "һНнΗʜ",
    "i": "іІιΙıɪӏ",
    "j": "јЈ",
    "k": "кКκΚᴋ",
    "l": "łʟ",
    "m": "мМΜᴍ",
    "n": "ηΝɴ",
    "o": "оОοΟøᴏ",
    "p": "рРρΡᴘ",
    "r": "ʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υᴜ",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
SUBSTITUTIONS = str.maketrans("01345789@$!", "oieastbgasi")
# Token that marks the end of a sentence or line, so phrases cannot match across it.
BOUNDARY_TOKEN = "."
# Smoothing constant added to the word count when computing hits per 100 words.
EXTRA_WORDS = 100

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!][^ ]*")
# Four or more single characters with the same separator between them, as in `i.d.i.o.t`.
_SPACED_LETTERS_PATTERN = re.compile(r"\b\w([ .*/-])(?:\w\1){2,}\w\b")
_REPEATED_LETTERS_PATTERN = re.compile(r"([^\W\d])\1\1+")


class _LazyTranslationTable(dict):
    """A `str.translate` table that computes and caches each entry on first lookup."""

    def __init__(self, function: Callable[[str], str]):
        super().__init__()
        self._function = function

    def __missing__(self, code_point: int) -> str:
        self[code_point] = self._function(chr(code_point))
        return self[code_point]


def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    lower = character.lower()[0]
    if category in ("Mn", "Me", "Cf"):
        return ""
    if character in ".?;\n":
        return BOUNDARY_TOKEN
    if category[0] in "LNM" or character in "@$!":
        return _HOMOGLYPH_TO_LATIN.get(character) or _HOMOGLYPH_TO_LATIN.get(
            lower, lower
        )
    return " "


def _strip_accent(character: str) -> str:
    base, *marks = unicodedata.normalize("NFD", character)
    return (
        _HOMOGLYPH_TO_LATIN.get(base, base)
        if all(map(unicodedata.combining, marks))
        else character
    )


class TextNormalizer:
    """Normalizes obfuscated text into plain lowercase words."""

    def __init__(self):
        self._characters = _LazyTranslationTable(_normalize_character)

    def words(self, text: str) -> list[str]:
        """Normalize and tokenize the text.

        Character widths and homoglyphs are normalized, invisible characters are removed, and
        leetspeak such as `1d10t` is decoded. Spaced-out letters are joined into one word. Numbers
        are preserved, and trailing symbols are treated as punctuation.
        """
        joined = _SPACED_LETTERS_PATTERN.sub(
            self._close_up, unicodedata.normalize("NFKC", text)
        )
        normalized = joined.translate(self._characters)
        return _LEETSPEAK_PATTERN.sub(
            self._spell_out, normalized.replace(BOUNDARY_TOKEN, f" {BOUNDARY_TOKEN} ")
        ).split()

    @staticmethod
    def _close_up(match: re.Match) -> str:
        """Join spaced-out characters into a word.

        Sequences of digits or of few distinct characters, as in tables or formulas, are unchanged.
        """
        characters = match[0][::2]
        is_word = len(set(characters)) > 3 and not characters.isdigit()
        return characters if is_word else match[0]

    @staticmethod
    def _spell_out(match: re.Match) -> str:
        suffix = match[0].rstrip("@$!")
        inside_word = match.start() > 0 and match.string[match.start() - 1] != " "
        if inside_word or any(map(str.isalpha, suffix)):
            suffix = suffix.translate(SUBSTITUTIONS)
        return f"{suffix} {BOUNDARY_TOKEN}" if match[0].endswith("!") else suffix


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases that suppress the matches they contain, and a bias.

    A term is a word or phrase, and a trailing `*` makes it a prefix match. An unaccented term also
    matches accented variants, while an accented term requires its accents. A text's score is the
    logistic function of the bias plus its weighted hits per 100 words.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


class LexiconMatcher:
    """Matches all lexicon terms and exceptions in a single pass with an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._folder = TextNormalizer()
        self._accents = _LazyTranslationTable(_strip_accent)
        self._automaton = ahocorasick.Automaton()
        terms = [(term, term) for term in lexicon.weights]
        for phrase, term in [(phrase, None) for phrase in lexicon.exceptions] + terms:
            words = self._folder.words(phrase)
            pattern = self._line(words)[: -1 if phrase.endswith("*") else None]
            if words and pattern not in self._automaton:
                self._automaton.add_word(
                    pattern, (term, len(pattern), pattern.endswith(" "))
                )
        self._automaton.make_automaton()

    @staticmethod
    def _line(words: list[str]) -> str:
        """Join and pad words with spaces, mapping `l` to `i` because `1` can represent either."""
        return f" {' '.join(words)} ".replace("l", "i")

    def rates(self, text: str) -> dict[str, float]:
        """Return each term's hits per 100 words, excluding hits inside an exception phrase.

        Runs of three or more identical letters are also collapsed to one and to two letters. Each
        term uses its highest hit count across these variants.
        """
        if not len(self._automaton):
            return {}
        words = self._folder.words(text)
        hits, normalized = self._hits(words), " ".join(words)
        if _REPEATED_LETTERS_PATTERN.search(normalized):
            for replacement in (r"\1", r"\1\1"):
                hits |= self._hits(
                    _REPEATED_LETTERS_PATTERN.sub(replacement, normalized).split()
                )
        scale = (
            100 / (len(words) - words.count(BOUNDARY_TOKEN) + EXTRA_WORDS)
            if hits
            else 0
        )
        return {term: count * scale for term, count in hits.items()}

    def _hits(self, words: list[str]) -> Counter:
        line = self._line(words)
        matches = {
            (end + 1 - length, has_trailing_space - end, term is not None, term or "")
            for variant in {line, line.translate(self._accents)}
            for end, (term, length, has_trailing_space) in self._automaton.iter(variant)
        }
        hits, exception_end = Counter(), -1
        for _, negated_end, is_term, term in sorted(matches):
            if not is_term:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                hits[term] += 1
        return hits

    def judge(self, text: str) -> dict:
        """Return the text's score between 0 and 1 and its distinct matched terms."""
        rates, lexicon = self.rates(text), self._lexicon
        logit = lexicon.bias + sum(
            lexicon.weights[term] * rate for term, rate in rates.items()
        )
        return {"score": 0.5 + 0.5 * math.tanh(logit / 2), "terms": sorted(rates)}
