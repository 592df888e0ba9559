"""Find mentions of lexicon terms in texts and score whether they are used or only quoted."""

import re
import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.arrays import WHITE_SPACE, Words, lengths_to_bounds, run_ids
from barloom.llm.calibration import sigmoid
from barloom.llm.levenshtein import SUFFIX_WILDCARD, NO_TERM, LexiconAutomaton

# Second-person and reported-speech cue words in English, German, French and Spanish.
SECOND_PERSON_CUES = (
    "you your yourself du dich dir dein ihr tu toi vous tú eres usted vosotros".split()
)
REPORTED_SPEECH_CUES = (
    "said says wrote called calling quoted word term slur sagte schrieb nannte wort "
    "dit écrit traité mot dijo escribió llamó palabra"
).split()

# Number of words on each side of a mention to search for cues and for quotation marks.
_CUE_WINDOW = 4
_QUOTE_WINDOW = 16
# Baseline log odds that a mention is abusive, followed by the weight of each context feature.
_PLAIN = 2.5
_ADDRESSED = 1.5
_REPORTED = -2.0
_QUOTED = -4.5

# These characters can replace letters inside a word, so they are stripped only from its ends.
_OBFUSCATION_CHARS = "!$*@"
_SEPARATORS = WHITE_SPACE + string.punctuation.encode().translate(
    None, _OBFUSCATION_CHARS.encode()
)
_STRIP_CHARS = _OBFUSCATION_CHARS + "«»“”„‘’¡¿…–—\u00a0"
_QUOTATION_PATTERN = re.compile(
    r"""(?<!\w)"(?=\S)[^"]*(?<=\S)"|(?<!\w)['‘](?=\S).*?(?<=\S)['’](?!\w)|[“„][^“”]*[“”]|«[^»]*»"""
)
# Minimum term lengths that allow one edit and two edits, respectively.
_EDIT_LENGTHS = (5, 9)


class Tokens:
    """Texts tokenized on whitespace and punctuation. `codes` indexes the lower-case `distinct`."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, _SEPARATORS)
        raw = self.words.strings().dictionary_encode()
        normalized = pc.utf8_lower(
            pc.utf8_trim(raw.dictionary, _STRIP_CHARS)
        ).dictionary_encode()
        self.distinct = normalized.dictionary
        self.codes = normalized.indices.to_numpy()[raw.indices.to_numpy()]
        self.text_of = run_ids(self.words.bounds)

    def abuse_scores(self, positions: np.ndarray) -> np.ndarray:
        """Score from context how likely each word at `positions` is used rather than quoted."""
        window_start, window_end = self._window(positions, _CUE_WINDOW)
        return sigmoid(
            _PLAIN
            + _ADDRESSED * self._has_any(SECOND_PERSON_CUES, window_start, window_end)
            + _REPORTED * self._has_any(REPORTED_SPEECH_CUES, window_start, positions)
            + _QUOTED * self._are_quoted(positions)
        )

    def _window(
        self, positions: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        bounds = self.words.bounds
        rows = self.text_of[positions]
        start = positions - radius
        end = positions + radius + 1
        return np.maximum(start, bounds[rows]), np.minimum(end, bounds[rows + 1])

    def _has_any(
        self, cues: Sequence[str], start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        cumsum = lengths_to_bounds(
            np.asarray(pc.is_in(self.distinct, pa.array(cues)))[self.codes]
        )
        return cumsum[end] > cumsum[start]

    def _are_quoted(self, positions: np.ndarray) -> np.ndarray:
        words, rows = self.words, self.text_of[positions]
        start, end = self._window(positions, _QUOTE_WINDOW)
        # At text boundaries, extend the window to include leading and trailing punctuation.
        low = np.where(
            start == words.bounds[rows], words.byte_bounds[rows], words.starts[start]
        )
        at_end = end == words.bounds[rows + 1]
        high = np.where(at_end, words.byte_bounds[rows + 1], words.ends[end - 1])
        data = words.data.tobytes()

        def is_quoted(window_start: int, word_start: int, window_end: int) -> bool:
            char_offset = len(data[window_start:word_start].decode())
            quotations = _QUOTATION_PATTERN.finditer(
                data[window_start:window_end].decode()
            )
            return any(
                match.start() <= char_offset < match.end() for match in quotations
            )

        return np.fromiter(map(is_quoted, low, words.starts[positions], high), bool)


@dataclass(frozen=True)
class Lexicon:
    """Lower-case terms (words or stems) and their confidence weights.

    Attributes:
        log_odds: Log odds that each term indicates abuse. Only whole words with positive log odds
            are fuzzy-matched.
        variant_trust: Fraction of each term's fuzzy matches that are true misspellings of it.
        innocent: Allowlist of words never treated as a misspelling or inflection of any term.
    """

    terms: Sequence[str]
    log_odds: np.ndarray
    variant_trust: np.ndarray
    innocent: Collection[str] = frozenset()

    def is_stem(self) -> np.ndarray:
        """Return a boolean mask of the terms that match by prefix."""
        return np.array([term.endswith(SUFFIX_WILDCARD) for term in self.terms], bool)

    def automaton(self) -> LexiconAutomaton:
        """Build a new automaton for the terms."""
        max_edits = np.searchsorted(
            _EDIT_LENGTHS, list(map(len, self.terms)), side="right"
        )
        is_fuzzy = (self.log_odds > 0) & ~self.is_stem()
        return LexiconAutomaton(self.terms, (max_edits * is_fuzzy).tolist())


class Mentions(NamedTuple):
    """Parallel arrays in text order. `weight` is the match confidence multiplied by `abuse`."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    abuse: np.ndarray
    weight: np.ndarray


class MentionFinder:
    """Matches tokens against a lexicon within a single task."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._automaton = lexicon.automaton()

    def find(self, tokens: Tokens) -> Mentions:
        """Return every exact or fuzzy term match, with its byte offsets within its text."""
        vocabulary = tokens.distinct.to_numpy(zero_copy_only=False).tolist()
        terms, edits = self._automaton.match(vocabulary)
        for code in np.flatnonzero(terms != NO_TERM):
            if vocabulary[code] in self._lexicon.innocent:
                terms[code] = NO_TERM
        positions = np.flatnonzero((terms != NO_TERM)[tokens.codes])
        rows = tokens.text_of[positions]
        codes = tokens.codes[positions]
        words = tokens.words
        abuse = tokens.abuse_scores(positions)
        start, end = (
            x[positions] - words.byte_bounds[rows] for x in (words.starts, words.ends)
        )
        confidence = np.where(
            edits[codes] > 0, self._lexicon.variant_trust[terms[codes]], 1.0
        )
        return Mentions(
            rows, start, end, terms[codes], edits[codes], abuse, confidence * abuse
        )
