"""Encode Arrow batches of text with the tokenizers library."""

import os
import string
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from fleetgauge.llm.batches import list_array, iter_slices, utf8_bytes

# Word lookups have per-call overhead, so encoding uses larger slices than other array code.
ENCODING_SLICE_SIZE = 2**21


def _byte_table(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_ASCII_SPACE = _byte_table(string.whitespace.encode())
# Leading UTF-8 bytes of every character that some regex engine treats as whitespace.
_MAY_BE_SPACE = _ASCII_SPACE | _byte_table(b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")
_ASCII_LETTER = _byte_table(string.ascii_letters.encode())
_PUNCTUATION = _byte_table(string.punctuation.replace("'", "").encode())

# Separator token for passing many words to the tokenizer in one string. It contains a split point,
# so it can never occur inside a word.
_DIVIDER = "\x00 \x01"
_WORDS_PER_ENCODE_CALL = 64
_PROBE_TEXT = "One two.\nThree,  four's\t\n\n5 (six)!\n"


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class BatchEncoder:
    """Caching encoder that matches whole-text tokenization but encodes each distinct word once.

    Texts are split before the last whitespace character preceding a word, and between a letter and
    punctuation. This is exact for tokenizers whose tokens never span a split point and that add no
    prefix to a text; a tokenizer that does either on the probe text is rejected. Special token
    strings are encoded as ordinary text. Up to `memory_bytes` of words are cached between batches.

    The encoder takes ownership of the tokenizer and mutates it, since a copy would cost 70 MB.
    """

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = 40 * 2**20) -> None:
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.add_tokens([AddedToken(_DIVIDER, normalized=False)])
        self._memory_bytes = memory_bytes
        self._forget()
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [expected_ids]:
            raise ValueError(
                "This tokenizer does not encode words independently of each other."
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = _ASCII_SPACE[data[:-1]] & ~_MAY_BE_SPACE[data[1:]]
        is_boundary[1:-1] |= _ASCII_LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return list_array(
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
            ids.values,
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._memory_bytes:
            self._forget()
        # Build the hash table from the batch's words, which are far fewer than the cached words.
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._words) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        self._words = pa.concat_arrays([self._words, new_words])
        new_ids = [
            self._tokenize(new_words[word_slice].to_pylist())
            for word_slice in iter_slices(new_words, 2**16)
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: list[str]) -> pa.ListArray:
        # Disable tokenizer parallelism because Spark already runs a task on every core. Both
        # settings are applied here because neither survives pickling.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.encode_special_tokens = True
        joined = [
            _DIVIDER.join([*chunk, ""])
            for chunk in batched(words, _WORDS_PER_ENCODE_CALL)
        ]
        encodings = self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([encoding.ids for encoding in encodings]).astype(np.int32)
        is_separator = ids == self._tokenizer.token_to_id(_DIVIDER)
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(words))
        return list_array(np.append(0, end_offsets), ids[~is_separator])

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
