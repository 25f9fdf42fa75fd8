"""Vectorized code point classification and word tokenization."""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from fleetgauge.llm.batches import lengths_to_offsets

OTHER, DIGIT, MARK, LETTER, CAPITAL, IDEOGRAPH = range(6)

# Later classes override earlier ones.
_CHAR_CLASS_PATTERNS = {
    DIGIT: r"\p{N}+",
    MARK: r"\p{M}+",
    LETTER: r"\p{L}+",
    CAPITAL: r"[\p{Lu}\p{Lt}]+",
    IDEOGRAPH: r"(?V1)[\p{Han}&&\p{L}]+",
}
_HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text i spans indices `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a newline after each text, and the text offsets."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(
        np.array([len(text) + 1 for text in strings], np.int64)
    )


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point. Classes >= `LETTER` are Unicode letters."""
    return _build_lookup_tables()[0].take(code_points)


def to_lower_case(code_points: np.ndarray) -> np.ndarray:
    """Lowercase each code point. Length is preserved, so offsets remain valid."""
    return _build_lookup_tables()[1].take(code_points)


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into words and hash each word case-insensitively.

    A word is a run of letters, marks and digits, or a single ideograph. Start and end offsets are
    in code points, relative to the text containing the word.
    """
    code_points, text_offsets = to_code_points(texts)
    classes = classify_code_points(code_points)
    is_word_char = classes != OTHER
    is_joinable = is_word_char & (classes != IDEOGRAPH)
    starts = np.flatnonzero(is_word_char & ~(is_joinable & np.roll(is_joinable, 1)))
    ends = np.flatnonzero(is_word_char & ~(is_joinable & np.roll(is_joinable, -1))) + 1
    # Polynomial hash: sum code_point * base^position over each word, then divide by base^start.
    powers = np.full(len(code_points), _HASH_BASE, np.uint64).cumprod()
    inverse_powers = np.full(
        len(code_points), pow(_HASH_BASE, -1, 2**64), np.uint64
    ).cumprod()
    hashes = (
        np.add.reduceat(to_lower_case(code_points) * is_word_char * powers, starts)
        * inverse_powers[starts]
    )
    bounds = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(bounds))
    return Words(splitmix64(hashes), bounds, starts - text_starts, ends - text_starts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    lowercase = np.arange(0x110000, dtype=np.uint32)
    all_chars = lowercase.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.zeros(len(lowercase), np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    for code_point in np.flatnonzero(classes == CAPITAL):
        lowercase[code_point] = ord(chr(code_point).lower()[0])
    return classes, lowercase
