"""Binary storage for token ids with random access to individual documents.

Each document is a separate Zstandard frame. Short frames compress poorly on their own, so they
share a dictionary trained on serialised id arrays. A store is a directory containing:

- ``dictionary``: the compression dictionary; empty if there were too few documents to train one.
- ``shards/*.tokens``: frames in ascending order of ``doc_id``, then an ``INDEX_ENTRY`` for each
  frame, then the ``TRAILER``. All numbers are little-endian.
- ``manifest``: a Parquet table of the shards, written last. Unlisted shards are orphans from
  failed tasks and are never read.

Tasks open the shards with ``pyarrow.fs``, so the directory must be on shared storage that both
PyArrow and Spark can access.
"""

import hashlib
import itertools
import struct
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from footfall.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
    chunk_ranges,
)
from footfall.llm.corpus import ScratchSpace, bounded_sample, get_texts_by_id
from footfall.llm.tasks import map_batches, map_stream, map_texts
from footfall.llm.tokenizing import ID_TYPE, CHUNK_BYTES, Tokenizer
from footfall.operators.skew import earlier
from footfall.sources.files import (
    exists,
    resolve_hadoop_path,
    read_bytes,
    rename,
    write_bytes,
)

MAGIC = b"FFTOKEN1"
INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("size", "<u4"), ("tokens", "<u4")]
)
# The SHA-256 digest of the dictionary, the number of documents, the bytes per id, and ``MAGIC``.
TRAILER = struct.Struct("<32sQB8s")

_SHARDS_SCHEMA = (
    "shard string, first_id long, last_id long, documents long, tokens long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_READ_BUFFER_TOKENS = 1 << 20


def write_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    path: str,
    end_id: int,
    dictionary_bytes: int = 1 << 16,
    sample_bytes: int = 4 << 20,
    level: int = 3,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a store at ``path``.

    The dictionary is trained on a sample of about ``sample_bytes`` of text. A completed store is
    never overwritten; an interrupted write can be retried.

    Null or empty text is stored as just the end id, and long texts are not truncated. Rows with a
    null id are dropped, duplicate ids are deduplicated by keeping the maximum text, and other
    columns are ignored. Empty input produces a store with no shards.
    """
    spark = documents.sparkSession
    if exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds a token store")
    texts = get_texts_by_id(documents)
    store_uri = _resolve_uri(spark, path)
    storage_dtype = (
        np.dtype("<u2") if max(tokenizer.id_limit - 1, end_id) < 1 << 16 else ID_TYPE
    )

    def serialise(batch: pa.RecordBatch) -> pa.Array:
        ids, offsets = tokenizer.encode(batch["text"], end_id)
        return to_binary_array(ids.astype(storage_dtype), offsets)

    sample = bounded_sample(texts, sample_bytes)
    encoded_sample = map_texts(
        sample, lambda batch: [[serialise(batch)]], "ids binary", CHUNK_BYTES
    )
    dictionary = _train_dictionary(
        encoded_sample.toArrow()["ids"].to_pylist(), dictionary_bytes, level
    )
    write_bytes(spark, f"{path}/dictionary", dictionary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        chunks = (
            batch.slice(first, last - first)
            for batch in batches
            for first, last in chunk_ranges(
                flatten_bytes(batch["text"])[1], CHUNK_BYTES
            )
        )
        encoded_chunks = (
            (chunk["doc_id"].to_numpy(), serialise(chunk).to_pylist())
            for chunk in chunks
        )
        yield from _write_shard(
            store_uri, encoded_chunks, dictionary, level, storage_dtype.itemsize
        )

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with ScratchSpace(spark) as scratch:
        shards = scratch.keep(map_stream(sorted_texts, write_shard, _SHARDS_SCHEMA))
        # This unpartitioned window holds only one row per task that wrote a shard.
        token_offset = zeroifnull(
            F.sum("tokens").over(earlier(Window.orderBy("first_id")))
        )
        staging_path = f"{path}/_manifest-{uuid.uuid4().hex}"
        shards.withColumn("start", token_offset).write.parquet(staging_path)
    rename(spark, staging_path, f"{path}/manifest")


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read documents from a store. If ``doc_ids`` is given, only their frames are read.

    The columns are ``doc_id``, ``start`` (the total token count of all preceding documents),
    ``n_tokens`` and ``ids`` (little-endian, 32 bits each). The read fails on a corrupt frame or a
    shard written with a different dictionary.
    """
    store_uri = _resolve_uri(spark, path)
    dictionary = read_bytes(spark, f"{path}/dictionary")
    shards = spark.read.parquet(f"{path}/manifest")
    requested_ids = None if doc_ids is None else list(doc_ids)
    if requested_ids is not None:
        ids = lit(requested_ids).cast("array<long>")
        shards = shards.filter(
            F.exists(
                ids, lambda doc_id: doc_id.between(shards.first_id, shards.last_id)
            )
        )

    def read_shards(batch: pa.RecordBatch) -> Iterator[list]:
        for shard in batch.to_pylist():
            shard_uri = f"{store_uri}/{shard['shard']}"
            yield from _read_shard(shard_uri, dictionary, shard["start"], requested_ids)

    return map_batches(
        shards.repartition(max(1, shards.count())), read_shards, _DOCUMENTS_SCHEMA
    )


def _resolve_uri(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _get_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    samples = sorted(set(samples), key=lambda ids: hashlib.sha256(ids).digest())
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails if the sample is too small; fall back to an empty dictionary.
        return b""


def _write_shard(
    store_uri: str,
    chunks: Iterator[tuple[np.ndarray, list[bytes]]],
    dictionary: bytes,
    level: int,
    id_bytes: int,
) -> Iterator[list]:
    """Write one shard, using a unique file name so that task attempts cannot collide."""
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    name = f"shards/{first_chunk[0][0]:020d}-{uuid.uuid4().hex}.tokens"
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    fs, store_dir = _get_filesystem(store_uri)
    fs.create_dir(f"{store_dir}/shards")
    index_chunks = []
    with fs.open_output_stream(f"{store_dir}/{name}", compression=None) as file:
        for doc_ids, id_arrays in itertools.chain([first_chunk], chunks):
            frames = [compressor.compress(ids) for ids in id_arrays]
            entries = np.zeros(len(frames), INDEX_ENTRY)
            entries["doc_id"] = doc_ids
            entries["size"] = [len(frame) for frame in frames]
            entries["tokens"] = [len(ids) // id_bytes for ids in id_arrays]
            index_chunks.append(entries)
            file.write(b"".join(frames))
        index = np.concatenate(index_chunks)
        index["offset"] = counts_to_offsets(index["size"])[:-1]
        file.write(index.tobytes())
        file.write(
            TRAILER.pack(
                hashlib.sha256(dictionary).digest(), len(index), id_bytes, MAGIC
            )
        )
    ids = index["doc_id"]
    yield [
        [name],
        [int(ids[0])],
        [int(ids[-1])],
        [len(index)],
        [int(index["tokens"].sum())],
    ]


def _read_shard(
    shard_uri: str, dictionary: bytes, base_offset: int, requested_ids: list[int] | None
) -> Iterator[list]:
    fs, path = _get_filesystem(shard_uri)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    with fs.open_input_file(path) as file:
        index_end = file.size() - TRAILER.size
        digest, count, id_bytes, magic = TRAILER.unpack(
            file.read_at(TRAILER.size, index_end)
        )
        if magic != MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError(
                f"{path} is not a shard written with this store's dictionary"
            )
        index_size = count * INDEX_ENTRY.itemsize
        index = np.frombuffer(
            file.read_at(index_size, index_end - index_size), INDEX_ENTRY
        )
        token_offsets = counts_to_offsets(index["tokens"])
        if requested_ids is None:
            row_ranges = chunk_ranges(token_offsets, _READ_BUFFER_TOKENS)
        else:
            row_ranges = [
                (row, row + 1)
                for row in np.flatnonzero(np.isin(index["doc_id"], requested_ids))
            ]
        for first, last in row_ranges:
            entries = index[first:last]
            frame_offsets = counts_to_offsets(entries["size"]).tolist()
            frames = file.read_at(frame_offsets[-1], entries["offset"][0])
            packed = b"".join(
                decompressor.decompress(frames[a:b])
                for a, b in zip(frame_offsets, frame_offsets[1:])
            )
            ids = np.frombuffer(packed, f"<u{id_bytes}").astype(ID_TYPE)
            id_arrays = to_binary_array(ids, counts_to_offsets(entries["tokens"]))
            yield [
                entries["doc_id"],
                base_offset + token_offsets[first:last],
                entries["tokens"],
                id_arrays,
            ]
