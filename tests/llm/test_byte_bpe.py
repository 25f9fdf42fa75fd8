"""Test byte-level BPE against tiktoken and Hugging Face tokenizers as independent references."""

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from fleetgauge.llm import byte_bpe, queries
from fleetgauge.llm.encoding import BatchEncoder, tokenizer_path
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    random_text,
    sha256,
)

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*" \n\t\r\x00\x01\x1c\x85\xa0 　aZ'st.!<9é́日😀", "<|endoftext|>"])
).map("".join)


def offsets(encoding, text):
    byte_to_char = [
        char_index
        for char_index, character in enumerate(text)
        for _ in character.encode()
    ]
    starts, ends, byte_offset = [], [], 0
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        starts.append(byte_to_char[byte_offset])
        byte_offset += len(token)
        ends.append(byte_to_char[byte_offset - 1] + 1)
    return starts, ends


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.ByteCodec.from_file(tokenizer_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def by_ranks():
    ranks = byte_bpe.read_ranks(tokenizer_path(queries.BYTE_VOCABULARY))
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", queries.WORD_VOCABULARY])
def encoder_and_library(request):
    tokenizer, reference = (
        Tokenizer.from_file(tokenizer_path(request.param)) for _ in range(2)
    )
    reference.encode_special_tokens = True
    return BatchEncoder(tokenizer, memory_bytes=2000), reference


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXTS | st.text(), min_size=1, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(codec, by_ranks, batch):
    ids, starts, ends, decoded = codec.round_trip(pa.array(batch))
    assert ids.to_pylist() == [by_ranks.encode_ordinary(text) for text in batch]
    assert decoded.to_pylist() == [text.encode() for text in batch]
    actual_offsets = list(zip(starts.to_pylist(), ends.to_pylist()))
    assert actual_offsets == [offsets(by_ranks, text) for text in batch]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXTS | st.text(), min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encoder_and_library, batch):
    encoder, reference = encoder_and_library
    expected = [reference.encode(text, add_special_tokens=False).ids for text in batch]
    assert encoder.encode(pa.array(batch)).to_pylist() == expected


def test_rejects_tokenizer_incompatible_with_per_word_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError):
        BatchEncoder(tokenizer)


def test_offsets_match_hugging_face_tokenizer():
    path = tokenizer_path("byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    batch = ["naïve 😀😀 日本語  x\n\ny", "", random_text(1)]
    _, starts, ends = byte_bpe.ByteCodec.from_file(path).encode(pa.array(batch))
    actual_offsets = [
        list(zip(*bounds)) for bounds in zip(starts.to_pylist(), ends.to_pylist())
    ]
    assert actual_offsets == [reference.encode(text).offsets for text in batch]


def test_decoding_reassembles_multibyte_characters_and_replaces_invalid_input(
    spark, codec, by_ranks
):
    ids = by_ranks.encode_ordinary("a🦜")
    assert len(ids) > 2 and list(codec.decode_stream(ids)) == ["a", "🦜"]
    id_lists = [ids, ids[:-1], [10**6], [-1], [None], None]
    tokens_df = spark.createDataFrame(
        enumerate(id_lists), "n int, token_ids array<int>"
    )
    decoded_df = byte_bpe.decode_documents(tokens_df, codec).select("n", "decoded_text")
    assert_rows_equal(decoded_df, enumerate(["a🦜", "a�", "�", "�", "�", ""]))


def test_edge_case_documents_round_trip(spark, codec, by_ranks):
    encoded_df = byte_bpe.encode_documents(edge_case_documents(spark), codec)
    decoded_df = byte_bpe.decode_documents(encoded_df, codec)
    for text, ids, decoded_text in collect_rows(
        decoded_df.select("text", "token_ids", "decoded_text")
    ):
        assert decoded_text == (text or "") and ids == by_ranks.encode_ordinary(
            decoded_text
        )
    assert_extra_columns_preserved(decoded_df)
    assert byte_bpe.encode_documents(documents(spark, []), codec).collect() == []


def test_corpus_digests_match_tiktoken(spark, corpus, texts, by_ranks):
    ids_by_doc = {
        doc_id: by_ranks.encode_ordinary(text) for doc_id, text in texts.items()
    }
    spans = [(doc_id, *offsets(by_ranks, text)) for doc_id, text in texts.items()]
    spans_df = spark.createDataFrame(
        spans, "doc_id long, starts array<int>, ends array<int>"
    )
    span_hashes = dict(
        collect_rows(spans_df.select("doc_id", F.xxhash64("starts", "ends")))
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(texts[doc_id]),
            span_hashes[doc_id],
        )
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_rows_equal(queries.token_round_trips(spark, corpus), expected)
