"""Canonical templates: text with its numbers, names and units replaced by typed placeholders.

"Ann walks 3 miles" and "Omar walks twelve km" both become "<name> walks <number> <unit>". Token
types are context-independent, so a passage has the same template wherever it is quoted.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmark.llm.word_arrays import (
    WindowHashes,
    lengths_to_offsets,
    hash_strings,
    hash_windows,
    concat_ranges,
    split_words,
)

WORD, NAME, UNIT, NUMBER = range(4)

# English number words, units of measure, and common sentence starters that are not names.
_NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
_UNIT_NOUNS = (
    """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard
    mile milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre gallon pint
    cup second minute hour day week month year dollar cent euro degree""".split()
)
_UNITS = [
    *_UNIT_NOUNS,
    *(f"{noun}s" for noun in _UNIT_NOUNS),
    *"inch inches foot feet mm cm m km ft mi mg g kg oz lb lbs ml l mph percent yen".split(),
]
_SENTENCE_STARTERS = """a after an and as at before but by each every find for from given he her his how i if
    in is it its of on she so that the their then there these they this to we what when where which
    who why with you""".split()
_CURRENCIES = {"$": "dollar", "€": "euro", "£": "pound", "¥": "yen"}

_PLACEHOLDERS = ["", "<name>", "<unit>", "<number>"]
_SEPARATOR_REPLACEMENTS = [
    *((f"[{symbol}]([0-9])", rf" {name} \1") for symbol, name in _CURRENCIES.items()),
    (r"([0-9])[.,/:]([0-9])", r"\1\2"),
    (r"[^\p{L}\p{M}\p{N}]+", " "),
]


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts; text `i` spans `bounds[i]` to `bounds[i + 1]`."""

    values: np.ndarray
    types: np.ndarray
    bounds: np.ndarray

    def literal_windows(self, width: int) -> WindowHashes:
        """Hash sliding windows of the lowercased tokens, without placeholder substitution."""
        return hash_windows(self.values, self.bounds, width)

    def template_windows(self, width: int) -> WindowHashes:
        """Hash sliding windows of the template. Windows with no placeholder keep their literal hash."""
        return hash_windows(self.template(), self.bounds, width)

    def template(self) -> np.ndarray:
        """Return the token hashes with each slot replaced by the placeholder for its type."""
        placeholders = hash_strings(pa.array(_PLACEHOLDERS))[self.types]
        return np.where(self.types == WORD, self.values, placeholders)

    def anchored_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and lengths of the runs from each slot to the second plain word on each side."""
        slots = np.flatnonzero(self.types != WORD)
        word_positions = np.flatnonzero(self.types == WORD)
        anchors = np.concatenate([[-1, -1], word_positions, [len(self.types)] * 2])
        n_words_before = np.searchsorted(word_positions, slots)
        rows = np.searchsorted(self.bounds, slots, "right")
        left_anchors = anchors[n_words_before]
        right_anchors = anchors[n_words_before + 3]
        has_left = left_anchors >= self.bounds[rows - 1]
        has_right = right_anchors < self.bounds[rows]
        starts = np.concatenate([left_anchors[has_left], slots[has_right]])
        return (
            starts,
            np.concatenate([slots[has_left], right_anchors[has_right]]) - starts + 1,
        )

    def plain_words(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count the non-slot tokens in each run."""
        prefix_counts = lengths_to_offsets(self.types == WORD)
        return prefix_counts[starts + lengths] - prefix_counts[starts]


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into word and number tokens, each with its type and the hash of its lowercase form."""
    words = split_words(texts)
    parts = split_words(_normalize_punctuation(words.vocabulary))
    lengths = np.diff(parts.bounds)[words.codes]
    codes = parts.codes[concat_ranges(parts.bounds[words.codes], lengths)]
    lowercased = pc.utf8_lower(parts.vocabulary)
    types = _classify_tokens(parts.vocabulary, lowercased)
    return Tokens(
        hash_strings(lowercased)[codes],
        types[codes],
        lengths_to_offsets(lengths)[words.bounds],
    )


def _normalize_punctuation(words: pa.Array) -> pa.Array:
    """Replace punctuation with spaces. "$1,200.50" becomes a unit and a single number."""
    for pattern, replacement in _SEPARATOR_REPLACEMENTS:
        words = pc.replace_substring_regex(words, pattern, replacement)
    return words


def _classify_tokens(tokens: pa.Array, lowercased: pa.Array) -> np.ndarray:
    def is_in(word_list: list[str]) -> pa.Array:
        return pc.is_in(lowercased, pa.array(word_list, lowercased.type))

    conditions = {
        NUMBER: pc.or_(
            pc.match_substring_regex(tokens, "^[0-9]"), is_in(_NUMBER_WORDS)
        ),
        UNIT: is_in(_UNITS),
        NAME: pc.and_not(
            pc.match_substring_regex(tokens, r"^\p{Lu}\p{Ll}"),
            is_in(_SENTENCE_STARTERS),
        ),
    }
    masks = [
        condition.to_numpy(zero_copy_only=False) for condition in conditions.values()
    ]
    return np.select(masks, list(conditions), WORD).astype(np.int8)
