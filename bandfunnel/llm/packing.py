"""Pack documents, in order, into fixed-length sequences, choosing split points by dynamic programming.

Splitting between documents is free, splitting between sentences truncates a document and has a small penalty, and
splitting inside a long sentence has a larger one. Unused space in a sequence is padded. The algorithm minimizes
padding plus penalties exactly, in time linear in the number of candidate split points.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, inline, shiftright, substring

from bandfunnel.llm import arrays, tokens
from bandfunnel.llm.ordering import partition_into_blocks, with_offsets
from bandfunnel.operators.skew import lookup_join
from bandfunnel.sources.scratch import materialize

_SEQUENCES_PER_BATCH = 256
# A sequence id stores its index within the block in this many low bits, and the block id in the high bits.
_BLOCK_SHIFT = 32
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")


class SplitPenalties(NamedTuple):
    """The cost of splitting between sentences and inside a sentence, measured in padding tokens."""

    between_sentences: int = 16
    inside_sentence: int = 128


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 2048,
    penalties: SplitPenalties = SplitPenalties(),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them in ascending id order.

    Each block of documents is packed by one task and starts a new sequence. A null or empty text yields only
    ``end_id``, and long texts are split as often as needed. Duplicate rows are each packed, and null ids sort first.
    Ties between split points go to the later one. Empty input returns no rows.

    Args:
        documents: A DataFrame with ``doc_id`` and ``text``.
        tokenizer: The path to a ``tokenizers`` file, which must be the same on every executor.

    Returns:
        One row per sequence: ``sequence_id``, which is increasing but has gaps between blocks;
        ``token_ids``, as zero-padded little-endian unsigned 32-bit integers; and ``pieces``, each with ``doc_id``,
        ``start`` and ``length`` in the document, the document's ``doc_tokens``, and ``offset`` in the sequence.
    """
    piece_ddl = ", ".join(f"{name}: bigint" for name in _PIECE_FIELDS)
    get_encoder = tokens.make_encoder_getter(documents.sparkSession, tokenizer, end_id)
    pack = partial(_pack_block, get_encoder, sequence_length, penalties)
    blocks = partition_into_blocks(documents, block_bytes)
    return blocks.mapInArrow(
        pack, f"sequence_id bigint, token_ids binary, pieces array<struct<{piece_ddl}>>"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id``, its own ``token_ids`` and their ``ids_crc32`` checksum."""
    token_ids = substring(
        "token_ids",
        (4 * col("offset") + 1).cast("int"),
        (4 * col("length")).cast("int"),
    )
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces")).withColumn(
        "token_ids", token_ids
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def renumber_sequences(df: DataFrame) -> DataFrame:
    """Renumber ``sequence_id`` consecutively from 0.

    ``df`` must contain all sequences or all pieces. It is materialized in order to count them.
    """
    df = materialize(df.withColumn("block", shiftright("sequence_id", _BLOCK_SHIFT)))
    local_index = col("sequence_id") % (1 << _BLOCK_SHIFT)
    blocks, _ = with_offsets(
        df.groupBy("block").agg((F.max(local_index) + 1).alias("size")),
        ["block"],
        col("size"),
    )
    joined = lookup_join(
        df, blocks.select("block", col("offset").alias("first_id")), ["block"]
    )
    return joined.withColumn("sequence_id", col("first_id") + local_index).drop(
        "block", "first_id"
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the minimum-cost split positions for windows of at most ``length``, including both endpoints.

    The cost of ending a window at ``j`` is the minimum over all reachable ``i`` of
    ``cost[i] + length - (positions[j] - positions[i]) + penalties[j]``. Only ``cost[i] + positions[i]`` depends on
    ``i``, so a monotonic queue on that value keeps the best ``i`` at the front. ``positions`` must be increasing,
    with gaps of at most ``length``.
    """
    predecessors = [0]
    queue = deque([(positions[0], 0)])
    for end in range(1, len(positions)):
        while positions[end] - positions[queue[0][1]] > length:
            queue.popleft()
        best, start = queue[0]
        predecessors.append(start)
        cost_plus_position = best + length + penalties[end]
        while queue and queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, end))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _find_split_candidates(
    block: tokens.EncodedBatch, length: int, penalties: SplitPenalties
) -> tuple[list[int], list[int]]:
    """Return the candidate split positions and their penalties.

    Sentences longer than an eighth of a sequence also get closely spaced candidates inside them.
    """
    boundaries = np.union1d(block.borders, block.sentence_ends)
    sentence_lengths = np.diff(boundaries)
    stride = max(1, length // 128)
    n_interior = np.where(
        sentence_lengths > length // 8, (sentence_lengths - 1) // stride, 0
    )
    interior = np.repeat(boundaries[:-1], n_interior) + stride * arrays.concat_ranges(
        np.ones_like(n_interior), n_interior
    )
    candidate_groups = [block.borders, block.sentence_ends, interior]
    positions = np.concatenate(candidate_groups)
    costs = np.repeat([0, *penalties], list(map(len, candidate_groups)))
    order = np.argsort(positions)
    return positions[order].tolist(), costs[order].tolist()


def _encode_block(
    encoder: tokens.Encoder, batches: Iterator[pa.RecordBatch]
) -> tuple[pa.Array, tokens.EncodedBatch]:
    doc_ids = []
    token_ids = []
    doc_offsets = [np.zeros(1, np.int64)]
    sentence_ends = []
    for batch in batches:
        encoded = encoder.encode(batch["text"])
        batch_offset = doc_offsets[-1][-1]
        doc_ids += batch["key"].field("id").to_pylist()
        token_ids.append(encoded.ids)
        doc_offsets.append(batch_offset + encoded.borders[1:])
        sentence_ends.append(batch_offset + encoded.sentence_ends)
    return pa.array(doc_ids, pa.int64()), tokens.EncodedBatch(
        *map(np.concatenate, (token_ids, doc_offsets, sentence_ends))
    )


def _pack_block(
    get_encoder: Callable[[], tokens.Encoder],
    length: int,
    penalties: SplitPenalties,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = arrays.split_batches(batches, tokens.BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    first_id = first_batch["block"][0].as_py() << _BLOCK_SHIFT
    doc_ids, block = _encode_block(get_encoder(), chain([first_batch], batches))
    all_splits = np.array(
        find_optimal_splits(*_find_split_candidates(block, length, penalties), length)
    )
    for start in range(0, len(all_splits) - 1, _SEQUENCES_PER_BATCH):
        splits = all_splits[start : start + _SEQUENCES_PER_BATCH + 1]
        padded = np.zeros((len(splits) - 1, length), "<u4")
        padded[np.arange(length) < np.diff(splits)[:, None]] = block.ids[
            splits[0] : splits[-1]
        ]
        token_ids = arrays.as_binary(padded, length * np.arange(len(splits)))
        columns = [
            first_id + start + np.arange(len(padded)),
            token_ids,
            _build_pieces(doc_ids, block.borders, splits),
        ]
        yield pa.record_batch(columns, ["sequence_id", "token_ids", "pieces"])


def _build_pieces(
    doc_ids: pa.Array, doc_offsets: np.ndarray, splits: np.ndarray
) -> pa.Array:
    """Build the list of document pieces for each sequence between consecutive split points."""
    boundaries = np.union1d(
        splits, doc_offsets[slice(*np.searchsorted(doc_offsets, splits[[0, -1]]))]
    )
    starts = boundaries[:-1]
    doc_indices = arrays.find_segment_indices(doc_offsets, starts)
    fields = [
        doc_ids.take(doc_indices),
        starts - doc_offsets[doc_indices],
        np.diff(boundaries),
        doc_offsets[doc_indices + 1] - doc_offsets[doc_indices],
        starts - splits[arrays.find_segment_indices(splits, starts)],
    ]
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, splits),
        pa.StructArray.from_arrays(fields, _PIECE_FIELDS),
    )
