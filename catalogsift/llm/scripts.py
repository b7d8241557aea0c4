"""Tokenise texts into single-script words, and words into hashed character n-grams."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from catalogsift.llm.arrays import (
    from_buffers,
    mix64,
    counts_to_offsets,
    concat_ranges,
    to_buffers,
)

# The main Unicode blocks of each script. Letters outside these ranges are classified as "other".
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPTS = ("other", *SCRIPT_RANGES)
MAX_NGRAM_LENGTH = 5

_NO_LETTER, _MARK = -1, -2


class ScriptWords(NamedTuple):
    """The words of a batch of texts in reading order, with their shared lowercase vocabulary.

    Attributes:
        counts: Number of words in each text.
        starts: Start offset of each word within its text, in code points.
        lengths: Length of each word, in code points.
        codes: Vocabulary index of each word.
        scripts: Index into `SCRIPTS` for each vocabulary entry.
        spellings: Code points of each vocabulary entry, as 32-bit integers.
    """

    counts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    scripts: np.ndarray
    spellings: pa.Array

    def grams(self, n_features: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return, for each n, the hashed n-gram feature at every position in the vocabulary.

        Each entry is padded with a space on both sides, and the second return value holds the
        padded lengths. Feature 0 marks positions where an n-gram would run past the entry's end.
        """
        data, offsets = to_buffers(self.spellings)
        sizes = np.diff(offsets) // 4 + 2
        bounds = counts_to_offsets(sizes)
        padded = np.full(bounds[-1] + MAX_NGRAM_LENGTH, ord(" "), np.uint64)
        padded[concat_ranges(bounds[:-1] + 1, sizes - 2)] = data.view(np.uint32)

        remaining = np.repeat(bounds[1:], sizes) - np.arange(bounds[-1])
        hashes = np.zeros(bounds[-1], np.uint64)
        features = []
        for shift in range(MAX_NGRAM_LENGTH):
            hashes = mix64(hashes + padded[shift : shift + len(hashes)])
            feature = ((hashes >> 32) * (n_features - 1) >> 32).view(np.int64) + 1
            features.append(feature * (remaining > shift))
        return features, sizes


def split_words_by_script(texts: pa.Array) -> ScriptWords:
    """Split non-null texts into maximal runs of same-script letters and their combining marks."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    text_starts = (
        counts_to_offsets(np.fromiter(map(len, strings), np.int64, len(strings)) + 1)
        + 1
    )

    alphabet = np.union1d(np.arange(0x100), code_points[code_points > 0xFF])
    script_lookup = np.zeros(alphabet[-1] + 1, np.int8)
    lower_lookup = np.zeros(alphabet[-1] + 1, np.uint32)
    script_lookup[alphabet] = _classify_code_points(alphabet)
    lower_lookup[alphabet] = [
        ord(chr(code_point).lower()[0]) for code_point in alphabet
    ]
    scripts = script_lookup[code_points]
    if len(marks := np.flatnonzero(scripts == _MARK)):
        is_run_start = np.diff(marks, prepend=-1) != 1
        scripts[marks] = scripts[
            np.maximum.accumulate(np.where(is_run_start, marks - 1, 0))
        ]

    bounds = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    is_word = scripts[bounds[:-1]] != _NO_LETTER
    starts = bounds[:-1][is_word]
    lengths = np.diff(bounds)[is_word]
    letters = lower_lookup[code_points[scripts != _NO_LETTER]]
    encoded = from_buffers(letters, counts_to_offsets(lengths)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    entry_scripts = np.zeros(len(encoded.dictionary), np.int64)
    entry_scripts[codes] = scripts[starts]

    counts = np.diff(starts.searchsorted(text_starts))
    starts = starts - np.repeat(text_starts[:-1], counts)
    return ScriptWords(
        counts, starts, lengths, codes, entry_scripts, encoded.dictionary
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    scripts = np.zeros(len(code_points), np.int8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for low, high in blocks:
            scripts[
                code_points.searchsorted(low) : code_points.searchsorted(high, "right")
            ] = script_id
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in code_points]
    )
    return np.select(
        [categories == "L", categories == "M"], [scripts, _MARK], _NO_LETTER
    )
