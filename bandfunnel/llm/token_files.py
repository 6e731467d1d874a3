"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

Each file holds one block of documents, concatenated in ascending id order and split into sequences. Each row has:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them.
- ``attention_mask``: a fixed-size list of booleans, false for the padding in a file's last sequence.
- ``documents``: the ``doc_id`` and ``offset`` of each document that starts in the sequence.

All batches except a file's last have the same number of rows, and the Parquet table ``manifest`` records their byte
offsets, so any sequence can be read zero-copy with a single seek. The manifest is written last and lists only
complete files. Executors access the directory through Arrow, which supports local, HDFS, S3 and GCS paths.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from bandfunnel.llm import arrays, tokens
from bandfunnel.llm.ordering import partition_into_blocks, with_offsets
from bandfunnel.sources.files import Location
from bandfunnel.sources.scratch import materialize

_BATCH_ROWS = 256
_FILE_METADATA_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_tokens": pa.int64(),
        "n_sequences": pa.int64(),
        "batch_offsets": pa.list_(pa.int64()),
    }
)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 2048,
    block_bytes: int = 16 << 20,
) -> None:
    """Tokenize all documents, append ``end_id`` to each, and write them to a directory that must not exist yet.

    A null or empty text is encoded as just ``end_id``, and a long text spans as many sequences as needed. Duplicate
    rows are all written, and null ids sort first. An empty input produces an empty manifest and no token files.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer: Path to a ``tokenizers`` file, which must be the same on every executor.
        block_bytes: Approximate bytes of input text per file.
    """
    output_dir = Location(documents.sparkSession, path)
    output_dir.require_absent()
    get_encoder = tokens.make_encoder_getter(documents.sparkSession, tokenizer, end_id)
    write = partial(_write_block, output_dir.full_path, get_encoder, sequence_length)
    files = materialize(
        partition_into_blocks(documents, block_bytes).mapInArrow(
            write, from_arrow_schema(_FILE_METADATA_SCHEMA)
        )
    )
    manifest, _ = with_offsets(files, ["file"], col("n_tokens"))
    manifest.withColumnRenamed("offset", "first_token").write.parquet(
        (output_dir / "manifest").path
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents from a directory of token files, one file per task.

    Returns:
        ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens``, and ``token_ids`` as
        little-endian unsigned 32-bit integers. Padding is not counted.
    """
    input_dir = Location(spark, path)
    files = spark.read.parquet((input_dir / "manifest").path).select(
        "file", "first_token"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return files.repartition(max(1, files.count())).mapInArrow(
        partial(_read_documents, input_dir.full_path), schema
    )


class TokenSequences:
    """Random access to the sequences in a directory of token files, for a training process without Spark."""

    def __init__(self, path: str) -> None:
        self._storage, self._folder = _resolve_filesystem(path)
        self._files = pq.read_table(
            f"{self._folder}/manifest", filesystem=self._storage
        ).sort_by("file")
        self._borders = arrays.lengths_to_offsets(self._files["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._borders[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask. For local files, both are memory-mapped views."""
        number = range(len(self))[number]
        file_idx = int(arrays.find_segment_indices(self._borders, number))
        batch_idx, row_idx = divmod(number - int(self._borders[file_idx]), _BATCH_ROWS)
        with self._storage.open_input_file(
            f"{self._folder}/{self._files['file'][file_idx]}"
        ) as source:
            schema = pa.ipc.read_schema(source)
            source.seek(self._files["batch_offsets"][file_idx][batch_idx].as_py())
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["attention_mask"][row_idx].values,
        )


class _SequenceWriter:
    """Packs a stream of documents into fixed-length sequences and flushes each batch as soon as it is full."""

    def __init__(self, sink: pa.NativeFile, id_limit: int, length: int) -> None:
        self._sink, self._length = sink, length
        self._ids = np.empty(0, np.uint16 if id_limit <= 1 << 16 else np.uint32)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_starts = np.empty(0, np.int64)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(self._ids.dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "documents": pa.list_(
                    pa.struct({"doc_id": pa.int64(), "offset": pa.int32()})
                ),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self.token_count = 0
        self.batch_offsets: list[int] = []

    def add(self, doc_ids: pa.Array, encoded: tokens.EncodedBatch) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_starts = np.concatenate(
            [self._doc_starts, len(self._ids) + encoded.borders[:-1]]
        )
        self._ids = np.concatenate([self._ids, encoded.ids.astype(self._ids.dtype)])
        while len(self._ids) >= _BATCH_ROWS * self._length:
            self._write(_BATCH_ROWS * self._length)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._stream.close()

    def _write(self, size: int) -> None:
        ids = np.pad(self._ids[:size], (0, -size % self._length))
        list_offsets = np.searchsorted(
            self._doc_starts, np.arange(0, len(ids) + 1, self._length)
        )
        offsets = pa.array(
            self._doc_starts[: list_offsets[-1]] % self._length, pa.int32()
        )
        docs = pa.StructArray.from_arrays(
            [self._doc_ids[: len(offsets)], offsets], ["doc_id", "offset"]
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(flat, self._length)
            for flat in (ids, np.arange(len(ids)) < size)
        ]
        # The stream writes its schema before the first batch.
        self.batch_offsets.append(self._sink.tell() or self._schema.serialize().size)
        self._stream.write(
            pa.record_batch(
                [*columns, pa.ListArray.from_arrays(list_offsets, docs)], self._schema
            )
        )
        self._doc_ids, self._doc_starts = (
            self._doc_ids[len(offsets) :],
            self._doc_starts[len(offsets) :] - size,
        )
        self._ids = self._ids[size:]
        self.token_count += size


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix(
            "file://"
        ).removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _write_block(
    path: str,
    get_encoder: Callable[[], tokens.Encoder],
    length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a block to a per-attempt temporary file, then rename it. Retries produce identical bytes."""
    batches = arrays.split_batches(batches, tokens.BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    encoder = get_encoder()
    filesystem, output_dir = _resolve_filesystem(path)
    filesystem.create_dir(output_dir)
    filename = f"tokens-{first_batch['block'][0].as_py():08d}.arrows"
    temp_path = f"{output_dir}/_draft-{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink:
        writer = _SequenceWriter(sink, encoder.id_limit, length)
        for batch in chain([first_batch], batches):
            writer.add(batch["key"].field("id"), encoder.encode(batch["text"]))
        writer.close()
    filesystem.move(temp_path, f"{output_dir}/{filename}")
    metadata = [
        filename,
        writer.token_count,
        -(-writer.token_count // length),
        writer.batch_offsets,
    ]
    yield pa.record_batch([[value] for value in metadata], schema=_FILE_METADATA_SCHEMA)


def _read_documents(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, input_dir = _resolve_filesystem(path)
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{input_dir}/{file['file']}") as source:
            yield from _reassemble_documents(
                pa.ipc.open_stream(source), file["first_token"]
            )


def _reassemble_documents(
    stream: pa.RecordBatchReader, start: int
) -> Iterator[pa.RecordBatch]:
    """Yield the documents in one file. Each batch's last document is buffered, as it may continue in the next."""
    ids = np.empty(0, "<u4")
    doc_ids = pa.array([], pa.int64())
    offsets = np.empty(0, np.int64)
    for batch in stream:
        docs = batch["documents"].flatten()
        row_indices = pc.list_parent_indices(batch["documents"]).to_numpy()
        positions = (
            row_indices * batch["input_ids"].type.list_size
            + docs.field("offset").to_numpy()
        )
        offsets = np.concatenate([offsets, len(ids) + positions])
        doc_ids = pa.concat_arrays([doc_ids, docs.field("doc_id")])
        ids = np.concatenate(
            [
                ids,
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten()),
            ]
        )
        yield _build_document_batch(doc_ids[:-1], ids, offsets, start)
        start = start + offsets[-1]
        ids = ids[offsets[-1] :]
        doc_ids = doc_ids[-1:]
        offsets = np.zeros(1, np.int64)
    yield _build_document_batch(doc_ids, ids, np.append(offsets, len(ids)), start)


def _build_document_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, start: int
) -> pa.RecordBatch:
    columns = [
        doc_ids,
        start + offsets[:-1],
        np.diff(offsets),
        arrays.as_binary(ids, offsets),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])
