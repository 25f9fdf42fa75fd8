"""Byte-level BPE encoding with token offsets, and decoding. No operation requires a shuffle."""

import base64
import codecs
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from fleetgauge.llm.batches import (
    lengths_to_offsets,
    list_array,
    utf8_bytes,
    with_computed_columns,
)
from fleetgauge.llm.documents import sanitize_text
from fleetgauge.llm.encoding import ENCODING_SLICE_SIZE, BatchEncoder

# Pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Models in the tokenizers library operate on characters. Printable Latin-1 bytes map to
# themselves, and the remaining bytes map to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CHARACTER = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

_TOKEN_SCHEMA = "token_ids array<int>, token_starts array<int>, token_ends array<int>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file, in which each line holds a Base64-encoded token and its rank."""
    lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def tokenizer_from_ranks(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Build a BPE tokenizer that always merges the adjacent pair forming the lowest-rank token."""
    vocabulary = {
        token.decode("latin-1").translate(_BYTE_TO_CHARACTER): rank
        for token, rank in ranks.items()
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for split in range(1, len(token))
        if token[:split] in vocabulary and token[split:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


class ByteCodec:
    """A byte-level tokenizer with an ID-to-bytes lookup table. Takes ownership of the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        vocabulary = tokenizer.get_vocab()
        self._encoder = BatchEncoder(tokenizer)
        # The extra entry after the highest ID is the fallback for out-of-vocabulary IDs.
        token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (
            max(vocabulary.values()) + 2
        )
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = token.translate(_CHARACTER_TO_BYTE).encode(
                "latin-1", "replace"
            )
        self._pieces = pa.array(token_bytes, pa.binary())

    @classmethod
    def from_file(cls, path: str) -> "ByteCodec":
        """Load a tokenizers `.json` file, or a rank file for any other extension."""
        if path.endswith(".json"):
            return cls(Tokenizer.from_file(path))
        return cls(tokenizer_from_ranks(read_ranks(path)))

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's token IDs and their start and end offsets in code points."""
        ids = self._encoder.encode(texts)
        data, text_offsets = utf8_bytes(texts)
        list_offsets = ids.offsets.to_numpy()
        byte_offsets = lengths_to_offsets(
            pc.binary_length(self._pieces).take(ids.values).to_numpy()
        )
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(list_offsets))
        starts = char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts
        ends = char_offsets[byte_offsets[1:]] - text_starts
        return [
            ids,
            *(
                list_array(list_offsets, offsets.astype(np.int32))
                for offsets in (starts, ends)
            ),
        ]

    def decode(self, ids: pa.ListArray) -> list[pa.Array]:
        """Decode each list of token IDs to bytes."""
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return [
            pc.binary_join(list_array(offsets, self._pieces_of(ids.flatten())), b"")
        ]

    def round_trip(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's IDs, starts and ends from `encode`, plus the decoded bytes."""
        ids, starts, ends = self.encode(texts)
        return [ids, starts, ends, *self.decode(ids)]

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Decode token IDs to text incrementally, buffering incomplete UTF-8 sequences."""
        token_bytes = (
            self._pieces_of(pa.array([token_id], pa.int64()))[0].as_py()
            for token_id in ids
        )
        return codecs.iterdecode(token_bytes, "utf-8", "replace")

    def _pieces_of(self, ids: pa.Array) -> pa.Array:
        token_ids = ids.fill_null(-1).to_numpy()
        unknown_id = len(self._pieces) - 1
        return self._pieces.take(
            np.where((token_ids < 0) | (token_ids > unknown_id), unknown_id, token_ids)
        )


def encode_documents(docs: DataFrame, codec: ByteCodec) -> DataFrame:
    """Add `token_ids` and their code point offsets, `token_starts` and `token_ends` (exclusive).

    When a character is split across tokens, each of them spans the whole character. Special tokens
    are neither added nor recognized. Null or empty text produces no tokens, and each row is encoded
    independently.
    """
    return with_computed_columns(
        docs, sanitize_text(), codec.encode, _TOKEN_SCHEMA, ENCODING_SLICE_SIZE
    )


def decode_documents(
    df: DataFrame, codec: ByteCodec, column: str = "token_ids"
) -> DataFrame:
    """Decode a column of token IDs, adding the raw `decoded_bytes` and `decoded_text`.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are preserved.
    Truncated characters, unknown IDs and null IDs each become U+FFFD. A null list is treated as
    empty.
    """
    decoded_df = with_computed_columns(
        df, F.col(column), codec.decode, "decoded_bytes binary"
    )
    text = F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    return decoded_df.withColumn("decoded_text", text)


def round_trip_documents(docs: DataFrame, codec: ByteCodec) -> DataFrame:
    """Add the IDs and offsets from `encode_documents`, plus `decoded_bytes`, in a single pass.

    Use this to verify that encoding is lossless. Null or empty text produces no tokens and no
    bytes, and each row is encoded independently.
    """
    schema = f"{_TOKEN_SCHEMA}, decoded_bytes binary"
    return with_computed_columns(
        docs, sanitize_text(), codec.round_trip, schema, ENCODING_SLICE_SIZE
    )
