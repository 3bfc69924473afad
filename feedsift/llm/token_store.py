"""Store token ids as flat binary files that a trainer can memory-map.

A store is a directory of shards plus a Parquet `manifest` table that lists them in order. Each shard
has two files: `<name>.ids` holds the concatenated token ids of its documents as 2- or 4-byte
little-endian unsigned integers, and `<name>.bounds` holds the Elias-Fano encoded document offsets.

Each task attempt writes to unique file names, and Spark commits the manifest rows of only one
attempt. A lost executor can therefore leave orphan files, but never a corrupt or duplicate shard.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.columns import floor_div
from feedsift.llm.arrays import offsets_from_lengths, to_list_array
from feedsift.llm.batches import Columns, iter_batch_chunks, map_partitions
from feedsift.llm.elias_fano import EliasFano
from feedsift.llm.stretches import (
    group_batches_by_split,
    build_sorted_splits,
    build_file_splits,
    parse_split_number,
)
from feedsift.llm.tokenization import Tokenizer
from feedsift.operators.ordering import force_repartition, with_running_aggregates
from feedsift.sources.files import Folder
from feedsift.sources.scratch import materialize

_SHARD_TOKENS = 2**24
_NUMBERS_PER_BLOCK = 64
_TOKENS_PER_READ = 2**20


class ShardReader:
    """Random-access reader for the documents in one shard, built from the store URI and the shard's manifest row."""

    def __init__(self, store_uri: str, name: str, id_bytes: int) -> None:
        self._system, store_dir = FileSystem.from_uri(store_uri)
        self._path = f"{store_dir}/{name}"
        self._id_bytes = id_bytes
        with self._system.open_input_stream(f"{self._path}.bounds") as stream:
            self._bounds = EliasFano.from_bytes(stream.read())

    def __len__(self) -> int:
        return self._bounds.size - 1

    def read(self, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of documents `first:end` and their boundary offsets within the shard."""
        offsets = self._bounds.select(np.arange(first, end + 1))
        n_ids = int(offsets[-1] - offsets[0])
        with self._system.open_input_file(f"{self._path}.ids") as file:
            content = file.read_at(
                n_ids * self._id_bytes, int(offsets[0]) * self._id_bytes
            )
        return np.frombuffer(content, f"<u{self._id_bytes}", n_ids), offsets

    def __getitem__(self, doc_index: int) -> np.ndarray:
        return self.read(doc_index, doc_index + 1)[0]


def _write_shard(
    store_uri: str, name: str, token_chunks: list[np.ndarray], lengths: np.ndarray
) -> None:
    fs, store_dir = FileSystem.from_uri(store_uri)
    with fs.open_output_stream(f"{store_dir}/{name}.ids") as stream:
        for chunk in token_chunks:
            stream.write(chunk)
    with fs.open_output_stream(f"{store_dir}/{name}.bounds") as stream:
        stream.write(EliasFano.encode(offsets_from_lengths(lengths)).to_bytes())


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    end_id: int,
    id_bytes: int,
    shard_tokens: int,
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Yield one list of chunks per shard, each a tuple of (document ids, token ids, token count per document)."""
    shard_chunks, n_tokens = [], 0
    for chunk in iter_batch_chunks(batches):
        token_ids, offsets = tokenizer.cache.encode(chunk["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype(f"<u{id_bytes}")
        # `take` copies the document ids, which would otherwise keep the whole batch in memory.
        shard_chunks.append(
            (
                chunk["doc_id"].take(np.arange(len(chunk))),
                token_ids,
                np.diff(offsets) + 1,
            )
        )
        n_tokens += len(token_ids)
        if n_tokens >= shard_tokens:
            yield shard_chunks
            shard_chunks, n_tokens = [], 0
    if shard_chunks:
        yield shard_chunks


def _write_store(
    splits_df: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    shard_tokens: int,
) -> None:
    """Write each split's shards from its current partition, then write the manifest that defines their order."""
    spark = splits_df.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty.")
    folder.create()
    store_uri = folder.uri()
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    id_bytes = 2 if max(tokenizer.n_ids - 1, end_id) < 2**16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        shard_counter = count()
        for split_id, split_batches in group_batches_by_split(batches):
            for shard_chunks in _encode_shards(
                split_batches, tokenizer_bc.value, end_id, id_bytes, shard_tokens
            ):
                doc_ids, token_chunks, lengths = zip(*shard_chunks)
                name = f"shard-{partition_id:07d}-{next(shard_counter):05d}-{uuid.uuid4().hex}"
                lengths = np.concatenate(lengths)
                _write_shard(store_uri, name, token_chunks, lengths)
                doc_ids = to_list_array(
                    pa.concat_arrays(doc_ids), np.array([0, len(lengths)])
                )
                yield {
                    "stretch": [split_id],
                    "name": [name],
                    "n_tokens": [lengths.sum()],
                    "doc_ids": doc_ids,
                }

    schema = f"stretch string, name string, n_tokens bigint, doc_ids array<{dict(splits_df.dtypes)['doc_id']}>"
    shards_df = materialize(map_partitions(splits_df, write_partition, schema))
    block = floor_div(parse_split_number(F.col("stretch")), _NUMBERS_PER_BLOCK)
    shards_df = with_running_aggregates(
        shards_df,
        [],
        F.struct("stretch", "name"),
        block,
        sums={"start": F.col("n_tokens")},
    )
    shards_df.select(
        "name", "start", "n_tokens", F.lit(id_bytes).alias("id_bytes"), "doc_ids"
    ).write.parquet(f"{path}/manifest")


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    order: Sequence[Column] = (),
    shard_tokens: int = _SHARD_TOKENS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text without truncation, append `end_id`, and write a new token store at `path`.

    Documents are sorted by `order`, then by id, nulls last; ties are broken by a hash of the text. A
    shard is closed soon after it reaches `shard_tokens` tokens. Executors must be able to access `path`
    through a PyArrow filesystem: a shared mount, HDFS, S3 or GCS. Raises `FileExistsError` if the
    directory is not empty.

    A null or empty text is encoded as just `end_id`. Duplicate rows are all written. Empty input
    produces a store with no shards. Other columns are ignored, regardless of their names.
    """
    _write_store(
        build_sorted_splits(docs, order, doc_id, text),
        path,
        tokenizer,
        end_id,
        shard_tokens,
    )


def write_tokens_as_stored(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    shard_tokens: int = _SHARD_TOKENS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Like `write_tokens`, but preserve the order of a pre-sorted Parquet table without shuffling the text.

    See `build_file_splits` for how rows that are not read directly from such a table are handled.
    """
    _write_store(
        build_file_splits(docs, doc_id, text), path, tokenizer, end_id, shard_tokens
    )


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read the shard files into one row per document: `doc_id`, `start`, `n_tokens`, `ids_crc32` and `ids`.

    `start` is the total token count of all preceding documents. The checksum is computed over the ids
    as little-endian unsigned 32-bit integers, so it is independent of the stored integer width.
    """
    store_uri = Folder(spark, path).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for manifest_row in (
            row for batch in batches for row in batch.to_struct_array()
        ):
            reader = ShardReader(
                store_uri,
                manifest_row["name"].as_py(),
                manifest_row["id_bytes"].as_py(),
            )
            docs_per_read = max(
                1, _TOKENS_PER_READ * len(reader) // manifest_row["n_tokens"].as_py()
            )
            for first in range(0, len(reader), docs_per_read):
                token_ids, shard_offsets = reader.read(
                    first, min(first + docs_per_read, len(reader))
                )
                token_ids, chunk_offsets = (
                    token_ids.astype("<u4"),
                    shard_offsets - shard_offsets[0],
                )
                yield {
                    "doc_id": manifest_row["doc_ids"].values[
                        first : first + docs_per_read
                    ],
                    "start": manifest_row["start"].as_py() + shard_offsets[:-1],
                    "n_tokens": np.diff(chunk_offsets),
                    "ids_crc32": [
                        zlib.crc32(doc_tokens)
                        for doc_tokens in np.split(token_ids, chunk_offsets[1:-1])
                    ],
                    "ids": to_list_array(token_ids.view("<i4"), chunk_offsets),
                }

    manifest_df = spark.read.parquet(f"{path}/manifest")
    id_type = manifest_df.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_partitions(
        force_repartition(manifest_df, "name"),
        read_partition,
        f"{schema}, ids array<int>" if with_ids else schema,
    )
