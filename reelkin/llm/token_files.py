"""Token ids stored as Arrow IPC stream files that a trainer can memory-map for random access.

A folder contains ``part-<number>.arrows`` shards and a Parquet ``manifest`` table with one row per shard. Within a
shard, the documents' token ids are concatenated and packed into fixed-length rows:

``input_ids``
    A fixed-size list of unsigned 16-bit integers, or 32-bit ones for a large vocabulary.
``attention_mask``
    A fixed-size list of booleans, false only for the padding in a shard's last row.
``doc_ids``, ``doc_ends``
    The documents that end in the row, and their exclusive end offsets within it. The end token may also occur
    inside a text, so it is not a reliable document delimiter.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    octet_length,
    spark_partition_id,
    substring,
    xxhash64,
    zeroifnull,
)

from reelkin.llm.corpus import cache_per_worker, select_texts
from reelkin.llm.pieces import (
    CHUNK_BYTES,
    PieceCache,
    load_tokenizer,
    read_tokenizer_json,
)
from reelkin.llm.words import parent_indices, rebatch_by_text_bytes
from reelkin.operators.ranking import with_running_totals
from reelkin.sources.folders import Folders
from reelkin.sources.point_reads import resolve_file_system
from reelkin.workspace import materialize, scratch_space, compute_num_partitions

MANIFEST = "manifest"
SHARDS = "shard int, file string, n_sequences long, n_ids long, n_documents long"
DIGESTS = "doc_id long, start long, n_tokens long, ids_crc32 long"
SORTED_CHARS = 16


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_bytes: int = 32 << 20,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the ids to a new folder in ``doc_id`` order.

    Each shard covers about ``shard_bytes`` of text. A null text is treated as empty and yields only ``end_id``.
    Duplicate rows are kept. Rows with the same ``doc_id`` are ordered deterministically by their text and may span
    multiple shards; null ids sort first. Empty input produces no shards.

    Shards are renamed into place once complete and the manifest is written last, so failed tasks can't corrupt it.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    target = Folders(spark, folder)
    if target.exists():
        raise FileExistsError(f"{folder} already exists")
    target.create("")
    uri = target.uri()
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    max_token_id = max(end_id, *load_tokenizer(tokenizer_json).get_vocab().values())
    schema = _shard_schema(
        pa.uint16() if max_token_id < 1 << 16 else pa.uint32(), sequence_length
    )
    get_cache = cache_per_worker(
        spark,
        lambda: _build_encoding_cache(
            tokenizer_json, schema.field("input_ids").type.value_type
        ),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            _encode_chunk(chunk, get_cache(), end_id)
            for chunk in rebatch_by_text_bytes(batches, CHUNK_BYTES)
        )
        if first_chunk := next(encoded, None):
            yield _write_shard(
                uri, schema, _pack_sequences(chain([first_chunk], encoded), schema)
            )

    n_bytes = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    with scratch_space(spark):
        shards = materialize(
            _range_partition_texts(
                texts, compute_num_partitions(spark, n_bytes / shard_bytes)
            ).mapInArrow(write_partition, SHARDS)
        )
        manifest = with_running_totals(
            shards, ["shard"], first_sequence="n_sequences", first_id="n_ids"
        )
        offsets = {
            "first_sequence": expr("first_sequence - n_sequences"),
            "first_id": expr("first_id - n_ids"),
        }
        manifest.withColumns(offsets).write.parquet(f"{folder}/{MANIFEST}")


def read_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read all shards and return ``(doc_id, start, n_tokens, ids_crc32)`` per document for verification.

    ``start`` is the document's global token offset, excluding padding. The checksum covers its token ids, including
    the end token, as little-endian 32-bit integers.
    """
    uri = Folders(spark, folder).uri()
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_stream(f"{path}/{shard['file']}") as stream:
                yield from _compute_shard_digests(
                    pa.ipc.open_stream(stream), shard["first_id"]
                )

    return manifest.repartitionById(max(manifest.count(), 1), col("shard")).mapInArrow(
        read_partition, DIGESTS
    )


class TokenSequences:
    """Zero-copy random access to a token folder on a mounted file system. Shards are memory-mapped lazily."""

    def __init__(self, folder: str) -> None:
        self._folder = Path(folder)
        parts = map(pq.read_table, (self._folder / MANIFEST).glob("*.parquet"))
        self._shards = pa.concat_tables(parts).sort_by("shard").to_pylist()
        self._mapped: dict[str, pa.Table] = {}

    def __len__(self) -> int:
        return sum(
            shard["first_sequence"] + shard["n_sequences"]
            for shard in self._shards[-1:]
        )

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence as views of the memory-mapped file."""
        if not 0 <= index < len(self):
            raise IndexError(
                f"there are {len(self)} sequences, and none has the number {index}"
            )
        shard = self._shards[
            bisect_right(self._shards, index, key=lambda shard: shard["first_sequence"])
            - 1
        ]
        if shard["file"] not in self._mapped:
            mapped_file = pa.memory_map(str(self._folder / shard["file"]))
            self._mapped[shard["file"]] = pa.ipc.open_stream(mapped_file).read_all()
        table = self._mapped[shard["file"]]
        row_index = index - shard["first_sequence"]
        return (
            table["input_ids"][row_index].values,
            table["attention_mask"][row_index].values,
        )


def _range_partition_texts(texts: DataFrame, n_shards: int) -> DataFrame:
    """Range-partition and sort the texts, balancing row counts even with skewed ids or duplicate rows.

    Spark samples the sort keys, so they use a prefix and a hash instead of the full text. Duplicate rows are salted
    with their source partition id, which is stable across task retries.
    """
    sort_keys = ["doc_id", substring("text", 1, SORTED_CHARS), xxhash64("text")]
    partitioned = texts.withColumn("origin", spark_partition_id()).repartitionByRange(
        n_shards, *sort_keys, "origin"
    )
    return partitioned.drop("origin").sortWithinPartitions(*sort_keys)


def _shard_schema(id_type: pa.DataType, seq_len: int) -> pa.Schema:
    sequence_fields = {
        "input_ids": pa.list_(id_type, seq_len),
        "attention_mask": pa.list_(pa.bool_(), seq_len),
    }
    return pa.schema(
        {
            **sequence_fields,
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
    )


def _build_encoding_cache(tokenizer_json: str, id_type: pa.DataType) -> PieceCache:
    tokenizer = load_tokenizer(tokenizer_json)

    def encode(pieces: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]

    return PieceCache(tokenizer, encode, pa.list_(id_type))


EncodedChunk = tuple[np.ndarray, pa.Array, np.ndarray]


def _encode_chunk(
    chunk: pa.RecordBatch, cache: PieceCache, end_id: int
) -> EncodedChunk:
    """Tokenize a chunk and return its concatenated token ids, document ids and document end offsets."""
    token_ids, offsets = cache.apply(chunk["text"])
    ends = token_ids.offsets.to_numpy()[offsets[1:]]
    return (
        np.insert(token_ids.flatten().to_numpy(), ends, end_id),
        chunk["doc_id"],
        ends + np.arange(1, len(ends) + 1),
    )


def _pack_sequences(
    chunks: Iterable[EncodedChunk], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack token ids into fixed-length rows, carrying any remainder into the next chunk and padding the last row."""
    seq_len = schema.field("input_ids").type.list_size
    ids = np.empty(0, np.uint16)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.empty(0, np.int64)
    for chunk_token_ids, chunk_doc_ids, chunk_doc_ends in chunks:
        doc_ends = np.concatenate((doc_ends, chunk_doc_ends + len(ids)))
        ids = np.concatenate((ids, chunk_token_ids))
        doc_ids = pa.concat_arrays([doc_ids, chunk_doc_ids])
        if n_packed := len(ids) // seq_len * seq_len:
            n_complete_docs = np.searchsorted(doc_ends, n_packed, "right")
            yield _rows(
                ids[:n_packed],
                doc_ids[:n_complete_docs],
                doc_ends[:n_complete_docs],
                schema,
            )
            ids = ids[n_packed:]
            doc_ids = doc_ids[n_complete_docs:]
            doc_ends = doc_ends[n_complete_docs:] - n_packed
    if len(ids):
        yield _rows(ids, doc_ids, doc_ends, schema)


def _rows(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, schema: pa.Schema
) -> pa.RecordBatch:
    seq_len = schema.field("input_ids").type.list_size
    padding = (0, -len(ids) % seq_len)
    offsets = pa.array(
        np.searchsorted(doc_ends, np.arange(0, len(ids) + seq_len, seq_len), "right"),
        pa.int32(),
    )
    columns = [
        pa.FixedSizeListArray.from_arrays(pa.array(np.pad(ids, padding)), seq_len),
        pa.FixedSizeListArray.from_arrays(
            pa.array(np.pad(np.ones(len(ids), bool), padding)), seq_len
        ),
        pa.ListArray.from_arrays(offsets, doc_ids),
        pa.ListArray.from_arrays(
            offsets, pa.array((doc_ends - 1) % seq_len + 1, pa.int32())
        ),
    ]
    return pa.record_batch(columns, schema=schema)


def _write_shard(
    uri: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> pa.RecordBatch:
    """Write this task's shard and return its manifest row."""
    task, (fs, path) = TaskContext.get(), resolve_file_system(uri)
    file_name = f"part-{task.partitionId():07d}.arrows"
    temp_path = f"{path}/.{file_name}.{task.taskAttemptId()}"
    totals = np.zeros(3, np.int64)
    with fs.open_output_stream(temp_path) as stream, pa.ipc.new_stream(
        stream, schema
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
            totals += (
                len(batch),
                batch["attention_mask"].flatten().true_count,
                len(batch["doc_ids"].flatten()),
            )
    fs.move(temp_path, f"{path}/{file_name}")
    counts = dict(zip(("n_sequences", "n_ids", "n_documents"), totals[:, None]))
    return pa.record_batch(
        {
            "shard": pa.array([task.partitionId()], pa.int32()),
            "file": [file_name],
            **counts,
        }
    )


def _compute_shard_digests(
    batches: Iterable[pa.RecordBatch], first_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield the document digests of one shard, keeping a running checksum for documents that span batches."""
    doc_start, crc = first_id, 0
    for batch in batches:
        ids = (
            pc.filter(batch["input_ids"].flatten(), batch["attention_mask"].flatten())
            .to_numpy()
            .astype("<u4")
        )
        row_indices = parent_indices(batch["doc_ends"].offsets.to_numpy())
        doc_ends = (
            row_indices * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        *complete_docs, remainder = np.split(ids, doc_ends)
        checksums = [
            zlib.crc32(tokens, 0 if i else crc)
            for i, tokens in enumerate(complete_docs)
        ]
        offsets = np.concatenate(([doc_start], first_id + doc_ends))
        digests = {
            "start": offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": np.array(checksums, np.int64),
        }
        yield pa.record_batch({"doc_id": batch["doc_ids"].flatten(), **digests})
        doc_start, crc, first_id = (
            offsets[-1],
            zlib.crc32(remainder, 0 if complete_docs else crc),
            first_id + len(ids),
        )
