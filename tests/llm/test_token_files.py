"""Test writing token ids to Arrow shards and reading them back."""

import shutil
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetgauge.llm import queries, token_files
from fleetgauge.llm.encoding import tokenizer_path
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents, edge_case_documents

PACKING_CONFIG = token_files.PackingConfig(
    end_id=2, sequence_length=16, sequences_per_batch=50, shard_tokens=99
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_VOCABULARY))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def write(docs_df, output_dir, packing_config=PACKING_CONFIG):
    vocabulary_path = tokenizer_path(queries.WORD_VOCABULARY)
    token_files.write_token_files(
        docs_df, vocabulary_path, str(output_dir), packing_config
    )
    return token_files.read_documents(docs_df.sparkSession, str(output_dir))


def test_corpus_checksums_match_reference(spark, corpus, texts, encode):
    expected, start = [], 0
    for doc_id in sorted(texts):
        ids = encode(texts[doc_id])
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_rows_equal(queries.packed_token_checksums(spark, corpus), expected)


def test_edge_case_rows_are_all_written_in_order(spark, tmp_path, encode):
    stored_df = write(edge_case_documents(spark), tmp_path)
    doc_ids, starts, lengths, tokens = zip(*collect_rows(stored_df.sort("start")))
    assert doc_ids == (-9, 1, 2, 3, 4, 5, 6, 6, 6, None, None)
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]]
    assert sorted(tokens) == sorted(encode(text) for _, text in EDGE_CASE_ROWS)


def test_sequences_are_fixed_length_and_reads_are_zero_copy(spark, tmp_path, encode):
    # The end-of-document id is also the id of a regular token that appears in this text.
    text = "a #b#c ###. " * 300
    write(documents(spark, [(1, text)]), tmp_path)
    (entry,) = token_files.read_manifest(spark, str(tmp_path)).collect()
    shard = token_files.TokenShard(f"file://{tmp_path}/{entry.file}")
    allocated_before = pa.total_allocated_bytes()
    sequences = [shard[index] for index in range(len(shard))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert len(sequences) == entry.n_sequences > PACKING_CONFIG.sequences_per_batch
    assert {(len(x), len(mask), x.dtype.name) for x, mask in sequences} == {
        (16, 16, "uint16")
    }
    assert [x for ids, mask in sequences for x in ids[mask.to_pylist()]] == encode(text)


def test_full_shard_rolls_over_and_orphan_files_are_ignored(spark, tmp_path):
    stored_df = write(documents(spark, [(1, LONG_TEXT)] * 2), tmp_path)
    shards = sorted(tmp_path.glob("*.arrow"))
    shutil.copy(shards[0], tmp_path / "shard-of-a-lost-task.arrow")
    assert len(shards) == 2 and stored_df.count() == 2


def test_large_token_ids_use_32_bits(spark, tmp_path):
    stored_df = write(
        documents(spark, [(1, None)]),
        tmp_path,
        token_files.PackingConfig(end_id=70_000),
    )
    assert collect_rows(stored_df) == [(1, 0, 1, [70_000])]


def test_empty_dataset_is_readable_and_not_overwritten(spark, tmp_path):
    assert write(documents(spark, []), tmp_path).collect() == []
    with pytest.raises(FileExistsError):
        write(documents(spark, []), tmp_path)
