"""Training token ids, packed into fixed-length sequences and stored in Arrow files.

A dataset is a directory of shards and a Parquet `manifest`. Each shard uses the Arrow IPC file
format: a stream of record batches and a footer that indexes them. Shards are uncompressed, so a
trainer can memory-map them for zero-copy access to any sequence. Each row is one sequence:

    input_ids       fixed-size list of uint16, or of uint32 if the vocabulary requires it
    attention_mask  fixed-size list of booleans, false for the padding at the end of a shard
    doc_ids         ids of the documents that end in this sequence
    doc_ends        end offset of each of those documents, in tokens from the start of the shard

Executors write the shards through pyarrow, so the directory must be on a shared file system that
pyarrow supports.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetgauge.llm.batches import list_array, map_batches, iter_slices
from fleetgauge.llm.documents import key_values, sanitize_text
from fleetgauge.llm.encoding import ENCODING_SLICE_SIZE, BatchEncoder
from fleetgauge.session import materialize
from fleetgauge.sources.folders import Folder

_MANIFEST_SCHEMA = "file string, first_token long, n_tokens long, first_sequence long, n_sequences long"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. A shard is closed once it reaches `shard_tokens` tokens."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    sequences_per_batch: int = 256
    shard_tokens: int = 2**27


def write_token_files(
    docs: DataFrame, tokenizer_file: str, output_dir: str, config: PackingConfig
) -> None:
    """Tokenize `docs`, append `end_id` to each, and write a new dataset in ascending doc_id order.

    A null or empty text produces only the end id. Every row is written, including duplicates; ties
    on doc_id are broken by text hash, and null ids sort last. A long document spans as many
    sequences as it needs. Empty input produces a dataset with no shards.

    Each task attempt writes to unique file names and the manifest lists only successful attempts,
    so a lost executor can leave an orphaned file but cannot corrupt the dataset.
    """
    if Folder(docs.sparkSession, output_dir).exists("manifest"):
        raise FileExistsError(f"{output_dir} already holds a dataset")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    max_token_id = max(config.end_id, config.pad_id, *tokenizer.get_vocab().values())
    token_dtype = np.uint16 if max_token_id < 2**16 else np.uint32
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        BatchEncoder(tokenizer)
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoded_chunks = (
            (
                batch["doc_id"][row_slice],
                broadcast_encoder.value.encode(batch["text"][row_slice]),
            )
            for batch in batches
            for row_slice in iter_slices(batch["text"], ENCODING_SLICE_SIZE)
        )
        for shard_index, first_chunk in zip(count(), encoded_chunks):
            partition_id = TaskContext.get().partitionId()
            file_name = (
                f"shard-{partition_id:07}-{shard_index:05}-{uuid.uuid4().hex}.arrow"
            )
            writer = _ShardWriter(f"{output_dir}/{file_name}", config, token_dtype)
            for doc_ids, token_ids in chain([first_chunk], encoded_chunks):
                writer.add(doc_ids, token_ids)
                if writer.n_tokens >= config.shard_tokens:
                    break
            writer.close()
            yield [file_name], [writer.n_tokens], [writer.n_sequences]

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    sorted_texts = texts.repartitionByRange(*key_values()).sortWithinPartitions(
        *key_values()
    )
    shards = map_batches(
        sorted_texts, write_shards, "file string, n_tokens long, n_sequences long"
    )
    # The unpartitioned window has only one row per shard, and file names sort in document order.
    cumulative_window = Window.orderBy("file")
    materialize(shards).withColumns(
        {
            "first_token": F.sum("n_tokens").over(cumulative_window)
            - F.col("n_tokens"),
            "first_sequence": F.sum("n_sequences").over(cumulative_window)
            - F.col("n_sequences"),
        }
    ).write.parquet(f"{output_dir}/manifest")


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return one row per shard, with its token and sequence counts and starting offsets."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{dataset_dir}/manifest")


def read_documents(
    spark: SparkSession, dataset_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read documents as `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    With `as_bytes`, token ids are serialized as little-endian uint32 bytes instead of an array.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for doc_ids, bounds, ids in TokenShard(
                f"{dataset_dir}/{entry['file']}"
            ).documents():
                to_array = _to_binary_array if as_bytes else list_array
                token_ids = to_array(bounds - bounds[0], ids.astype("<i4"))
                yield doc_ids, entry["first_token"] + bounds[:-1], np.diff(
                    bounds
                ), token_ids

    manifest = read_manifest(spark, dataset_dir)
    token_ids_type = "binary" if as_bytes else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {token_ids_type}"
    return map_batches(
        manifest.repartition(max(1, manifest.count())), read_shards, schema
    )


class TokenShard:
    """Random-access reader for one shard. Reads are zero-copy on a local or mounted disk."""

    def __init__(self, location: str) -> None:
        filesystem, path = _resolve_filesystem(location)
        self._reader = pa.ipc.open_file(filesystem.open_input_file(path))
        self._per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return (
            last_batch_index * self._per_batch
            + self._reader.get_batch(last_batch_index).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of a sequence, as views of the file."""
        batch_index, row_index = divmod(range(len(self))[index], self._per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of complete documents as (doc_ids, offsets in the shard, token ids)."""
        start, buffered_ids = 0, []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            buffered_ids.append(batch["input_ids"].flatten().to_numpy())
            bounds = np.append(start, batch["doc_ends"].flatten().to_numpy())
            if len(bounds) > 1:
                ids, remainder = np.split(
                    np.concatenate(buffered_ids), [bounds[-1] - start]
                )
                yield batch["doc_ids"].flatten(), bounds, ids
                start, buffered_ids = bounds[-1], [remainder]


class _ShardWriter:
    """Packs documents into one shard, buffering only the tokens that do not yet fill a batch."""

    def __init__(self, location: str, config: PackingConfig, token_dtype: type) -> None:
        self.n_tokens = self.n_sequences = 0
        self._packing = config
        self._ids = np.empty(0, token_dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_ends = np.empty(0, np.int64)
        fields = {
            "input_ids": pa.list_(
                pa.from_numpy_dtype(token_dtype), config.sequence_length
            ),
            "attention_mask": pa.list_(pa.bool_(), config.sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int64()),
        }
        self._schema = pa.schema(
            fields, {key: str(value) for key, value in vars(config).items()}
        )
        filesystem, path = _resolve_filesystem(location)
        filesystem.create_dir(path.rpartition("/")[0])
        self._stream = filesystem.open_output_stream(path)
        self._writer = pa.ipc.new_file(self._stream, self._schema)

    def add(self, doc_ids: pa.Array, ids: pa.ListArray) -> None:
        end_offsets = ids.offsets.to_numpy()[1:].astype(np.int64)
        terminated_ids = np.insert(
            ids.values.to_numpy().astype(self._ids.dtype),
            end_offsets,
            self._packing.end_id,
        )
        self._ids = np.concatenate([self._ids, terminated_ids])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_ends = np.append(
            self._doc_ends,
            self.n_tokens + end_offsets + np.arange(len(end_offsets)) + 1,
        )
        self.n_tokens += len(terminated_ids)
        while (
            len(self._ids)
            >= self._packing.sequences_per_batch * self._packing.sequence_length
        ):
            self._write(self._packing.sequences_per_batch)

    def close(self) -> None:
        if len(self._ids):
            self._write(-(-len(self._ids) // self._packing.sequence_length))
        self._writer.close()
        self._stream.close()

    def _write(self, n_sequences: int) -> None:
        sequence_length = self._packing.sequence_length
        ids, self._ids = np.split(self._ids, [n_sequences * sequence_length])
        pad_width = (0, n_sequences * sequence_length - len(ids))
        padded_ids = np.pad(ids, pad_width, constant_values=self._packing.pad_id)
        mask = np.pad(np.ones(len(ids), bool), pad_width)
        sequence_offsets = (
            self.n_sequences + np.arange(n_sequences + 1)
        ) * sequence_length
        bounds = np.searchsorted(self._doc_ends, sequence_offsets, "right")
        n_completed_docs = int(bounds[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(x), sequence_length)
            for x in (padded_ids, mask)
        ]
        columns += [
            list_array(bounds, x[:n_completed_docs])
            for x in (self._doc_ids, self._doc_ends)
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._doc_ids, self._doc_ends = (
            self._doc_ids[n_completed_docs:],
            self._doc_ends[n_completed_docs:],
        )
        self.n_sequences += n_sequences


def _to_binary_array(bounds: np.ndarray, ids: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a pyarrow file system and path."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(use_mmap=True), location.removeprefix(
            "file:"
        ).removeprefix("//")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
