"""Train the :mod:`maxent` language model on a corpus and score documents with it.

Spark counts the full vocabulary and assigns each word to a bin. A bounded lexicon of the most frequent words is sent
to every task, and the remaining words get their bins and counts from a join. Histories are hashed from the words
themselves, so scores do not depend on which lookup is used.

Training runs one gradient step per fold of the training documents. Each task accumulates the gradient for its
partition, Spark sums the partial results per slice, and only the model-sized weight update returns to the driver.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftleft,
    xxhash64,
)

from bandfunnel.llm import arrays
from bandfunnel.llm.corpus import select_keyed_texts, text_or_empty
from bandfunnel.llm.maxent import (
    BINS,
    FAN_OUT,
    HISTORY,
    MaxEnt,
    Tokens,
    compute_weight_update,
    table_bits_for,
)
from bandfunnel.operators.skew import lookup_join, salted_join
from bandfunnel.settings import SHUFFLE_PARTITIONS
from bandfunnel.sources.files import Location
from bandfunnel.sources.scratch import shuffle_cleanup, materialize, temporary_folder
from bandfunnel.sources.tables import create_literal_df

SMOOTHING = 0.1

_BATCH_BYTES = 1 << 22
_TOKENS_PER_CHUNK = 1 << 16
# A task emits counts for every weight table row regardless of input size, so give it about this many tokens per row.
_TASK_TOKENS_PER_ROW = 64
# Longer words are treated as rare regardless of frequency, which bounds the lexicon's size in bytes.
_MAX_WORD_BYTES = 64
# Keeps the softmax defined for a class with no words. Small enough not to affect scores.
_EMPTY_BIN_MASS = 1e-20
_TOKEN_COLUMNS = ("text", "bins", "rare_places", "rare_bins")
_SCORING_COLUMNS = ("key", "log_counts", *_TOKEN_COLUMNS)


class _Lexicon(NamedTuple):
    """A lookup table of frequent words. ``log_counts`` and ``bins`` end with a zero placeholder for all other words."""

    words: pa.Array
    log_counts: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(cls, frequent: pa.Table) -> "_Lexicon":
        log_counts = np.log10(frequent["count"].to_numpy() + SMOOTHING)
        bins = frequent["bin"].to_numpy()
        return cls(
            frequent["word"].combine_chunks(),
            np.append(log_counts, 0),
            np.append(bins, 0).astype(np.uint8),
        )

    def numbers(self, tokens: pa.Array) -> np.ndarray:
        return pc.index_in(tokens, self.words).fill_null(len(self.words)).to_numpy()


class LanguageModel(NamedTuple):
    """A trained model. ``rare_words`` has the ``word``, ``count`` and ``bin`` of each word outside the lexicon.

    ``training_scores``, if requested, matches the output of :func:`score_documents` for the training documents.
    """

    lexicon: _Lexicon
    maxent: MaxEnt
    rare_words: DataFrame
    train_tokens: int
    training_scores: DataFrame | None = None


def train_language_model(
    documents: DataFrame,
    class_hint: str | None = "lang",
    steps: int = 4,
    lexicon_size: int = 1 << 17,
    table_bits: int | None = None,
    with_scores: bool = False,
) -> LanguageModel:
    """Train a language model on every token of every document.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. A null or empty text
    yields only the end token, long texts are not truncated, and duplicate rows each count. Empty input produces a
    model with an empty vocabulary, which assigns probability 1 to every text.

    Args:
        documents: A DataFrame with ``text`` and the column named by ``class_hint``.
        class_hint: Words that mostly occur with the same value of this column, including null, share classes.
        steps: The number of gradient steps, one per fold.
        lexicon_size: The maximum number of words to broadcast. Affects how work is distributed, not the scores.
        table_bits: Each feature has ``2 ** table_bits`` weight rows per softmax. By default it is derived from
            the token count by :func:`maxent.table_bits_for`.
        with_scores: Also score the documents, which requires a ``doc_id`` column. This reuses the word lookups
            from training and needs no shuffle, whereas :func:`score_documents` would repeat them.
    """
    hint = lit("") if class_hint is None else text_or_empty(class_hint)
    texts = documents.select(hint.alias("hint"), text_or_empty().alias("text"))
    by_hint = texts.mapInArrow(
        _count_words, "word string, hint string, count bigint"
    ).groupBy("word", "hint")
    by_word = by_hint.agg(F.sum("count").alias("count")).groupBy("word")
    with temporary_folder(documents.sparkSession, "words") as folder:
        word_counts = materialize(
            by_word.agg(
                F.sum("count").alias("count"), _most_frequent_hint().alias("hint")
            ),
            folder / "counted",
        )
        vocabulary = materialize(_assign_bins(word_counts, folder))

    is_rare = _rare_word_condition(vocabulary, lexicon_size)
    lexicon = _Lexicon.of(vocabulary.where(~is_rare).toArrow())
    rare_words = vocabulary.where(is_rare)

    bin_stats = vocabulary.groupBy("bin").agg(F.sum("count"), count("*")).collect()
    bins, token_counts, type_counts = np.array(bin_stats, np.int64).reshape(-1, 3).T
    train_tokens = int(token_counts.sum())
    bin_mass = np.maximum(
        np.bincount(bins, token_counts + SMOOTHING * type_counts, BINS), _EMPTY_BIN_MASS
    )
    maxent = MaxEnt.untrained(
        bin_mass, table_bits_for(train_tokens) if table_bits is None else table_bits
    )
    scores = None
    if steps or with_scores:
        n_folds = max(steps, 1)
        with temporary_folder(documents.sparkSession, "training") as folder:
            folds = (
                select_keyed_texts(documents) if with_scores else texts.select("text")
            )
            folds = folds.withColumn("fold", pmod(xxhash64("text"), lit(n_folds)))
            columns = _SCORING_COLUMNS if with_scores else _TOKEN_COLUMNS
            with _encode_documents(folds, lexicon, rare_words) as encoded:
                folds = materialize(encoded.select("fold", *columns), folder / "folds")
            n_tasks = 1 + train_tokens // (
                n_folds * _TASK_TOKENS_PER_ROW * maxent.weights.shape[2]
            )
            for step in range(steps):
                _apply_gradient_step(
                    folds.where(col("fold") == step).coalesce(n_tasks), maxent
                )
            if with_scores:
                scores = _compute_scores(folds, maxent)
    return LanguageModel(lexicon, maxent, rare_words, train_tokens, scores)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log probability of each full text. Out-of-vocabulary words get only the smoothing count.

    An out-of-vocabulary word has no class, so its probability is independent of the history. A null or empty text
    is scored as just the end token. Duplicate rows are each scored, and empty input returns no rows.

    Args:
        documents: A DataFrame with ``doc_id`` and ``text``.

    Returns:
        One row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (the in-vocabulary token count), and the log10
        probabilities ``base_score``, from smoothed unigram frequencies, and ``score``, from the full model.
    """
    with _encode_documents(
        select_keyed_texts(documents), model.lexicon, model.rare_words
    ) as encoded:
        return _compute_scores(encoded, model.maxent)


def _compute_scores(encoded: DataFrame, maxent: MaxEnt) -> DataFrame:
    """Score keyed rows from :func:`_encode_documents` and materialize the result."""
    encoded = (
        encoded.select(*_SCORING_COLUMNS)
        .withColumn("doc_id", col("key.id"))
        .drop("key")
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    with _share_model(encoded.sparkSession, maxent) as get_maxent:
        return materialize(
            encoded.mapInArrow(partial(_score_texts, get_maxent), schema)
        )


@contextmanager
def _share_model(spark: SparkSession, maxent: MaxEnt) -> Iterator[Callable[[], MaxEnt]]:
    """Write the weights to shared storage and yield a model loader for tasks, valid inside the ``with`` block.

    A broadcast would leave each step's weights on every executor's disk until a later garbage collection.
    """
    with temporary_folder(spark, "model") as folder:
        files, path = _resolve_arrow_path(folder / "weights")
        with files.open_output_stream(path) as stream:
            pa.ipc.write_tensor(pa.Tensor.from_numpy(maxent.weights), stream)
        yield partial(_read_maxent, maxent.bin_mass, files, path)


def _resolve_arrow_path(location: Location) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        location.full_path.removeprefix("file:").replace("s3a://", "s3://", 1)
    )


def _read_maxent(bin_mass: np.ndarray, files: fs.FileSystem, path: str) -> MaxEnt:
    with files.open_input_file(path) as stream:
        return MaxEnt(bin_mass, pa.ipc.read_tensor(stream).to_numpy())


@contextmanager
def _encode_documents(
    texts: DataFrame, lexicon: _Lexicon, rare_words: DataFrame
) -> Iterator[DataFrame]:
    """Yield the rows with ``text`` as 32-bit token hashes, plus the tokens' ``bins``, valid inside the ``with`` block.

    ``rare_places`` lists the positions of tokens missing from the lexicon. For those seen in training, ``rare_bins``
    lists ``position * BINS + bin`` in arbitrary order. ``log_counts`` is summed over all in-vocabulary tokens.
    """
    encoded_ddl = "text binary, bins binary, rare_places array<int>, rare array<string>, log_counts double"
    with temporary_folder(texts.sparkSession, "tokens") as folder:
        encoded = texts.mapInArrow(
            partial(_encode_texts, lexicon),
            f"{texts.drop('text').schema.toDDL()}, {encoded_ddl}",
        )
        # Materialize to make the row ids stable. They distinguish duplicate rows.
        encoded = materialize(
            encoded.withColumn("row", monotonically_increasing_id()), folder / "rows"
        )
        rare_tokens = encoded.select(
            "row", inline(arrays_zip("rare_places", "rare")).alias("place", "word")
        )
        matched = salted_join(rare_tokens, rare_words, ["word"]).select(
            "row",
            "count",
            (col("place").cast("bigint") * BINS + col("bin")).alias("placed_bin"),
        )
        # The join spreads a row's words across partitions, so partial aggregation before the shuffle would not help.
        matched = (
            matched.repartition("row")
            .groupBy("row")
            .agg(
                collect_list("placed_bin").alias("rare_bins"),
                F.sum(log10(col("count") + SMOOTHING)).alias("rare_log_counts"),
            )
        )
        joined = encoded.join(
            materialize(matched, folder / "found").hint("merge"), "row", "left"
        )
        yield joined.withColumn(
            "log_counts", col("log_counts") + coalesce("rare_log_counts", lit(0.0))
        )


def _rare_word_condition(vocabulary: DataFrame, lexicon_size: int) -> Column:
    """Build a predicate for words excluded from the lexicon: long words, singletons and the least frequent."""
    is_long = octet_length("word") > _MAX_WORD_BYTES
    histogram = (
        vocabulary.where(~is_long).groupBy("count").agg(count("*").alias("words"))
    )
    # Each distinct count covers at least one word, so any cutoff falls within the top lexicon_size + 1 counts.
    top_counts = histogram.orderBy(desc("count")).take(lexicon_size + 1)
    counts, n_words = np.array(top_counts, np.int64).reshape(-1, 2).T
    return is_long | (
        col("count") <= int(counts[np.cumsum(n_words) > lexicon_size].max(initial=1))
    )


def _most_frequent_hint() -> Column:
    """Return a 16-bit hash of a word's most frequent hint. Using a number avoids a sort-based aggregation."""
    return F.max(shiftleft("count", 16) + pmod(F.hash("hint"), lit(1 << 16))) % (
        1 << 16
    )


def _assign_bins(word_counts: DataFrame, folder: Location) -> DataFrame:
    """Return each ``word`` with its ``count`` and equal-frequency ``bin``, binning by hint and descending count.

    Words with the same hint and count form a tier and are placed within it by hash, so only tiers need sorting.
    """
    tiers = materialize(
        word_counts.groupBy("hint", "count").agg(F.sum("count").alias("tokens")),
        folder / "tiers",
    )
    hint_totals = sorted(tiers.groupBy("hint").agg(F.sum("tokens")).collect())
    hints, token_counts = np.array(hint_totals, np.int64).reshape(-1, 2).T
    *starts, total = arrays.lengths_to_offsets(token_counts).tolist()
    hints = create_literal_df(
        word_counts.sparkSession,
        zip(hints.tolist(), starts, strict=True),
        "hint bigint, begin bigint",
    )
    running_total = F.sum("tokens").over(
        Window.partitionBy("hint").orderBy(desc("count"))
    )
    tiers = tiers.join(broadcast(hints), "hint").withColumn(
        "begin", col("begin") + running_total - col("tokens")
    )
    position = col("begin") + pmod(xxhash64("word"), col("tokens"))
    joined = lookup_join(
        word_counts, materialize(tiers, folder / "placed_tiers"), ["hint", "count"]
    )
    return joined.select(
        "word", "count", (position * BINS / max(total, 1)).cast("int").alias("bin")
    )


def _apply_gradient_step(texts: DataFrame, maxent: MaxEnt) -> None:
    """Apply one gradient ascent step in place. Each shuffle partition sums one strided slice of the weight rows."""
    spark = texts.sparkSession
    slices = SHUFFLE_PARTITIONS.of(spark)
    with _share_model(spark, maxent) as get_maxent, temporary_folder(
        spark, "step"
    ) as folder:
        task_counts = texts.mapInArrow(
            partial(_count_features, get_maxent, slices), "slice int, counts binary"
        )
        updates = task_counts.repartitionById(slices, "slice").mapInArrow(
            _compute_slice_updates, "slice int, step binary"
        )
        materialize(updates, folder / "slices")
        # Read the files instead of collecting, so the driver holds only one slice in memory at a time.
        files, path = _resolve_arrow_path(folder / "slices")
        for name in (folder / "slices").names("*.parquet"):
            with pq.ParquetFile(f"{path}/{name}", filesystem=files) as file:
                for row in file.read(use_threads=False).to_pylist():
                    update = np.frombuffer(row["step"], np.float32).reshape(-1, FAN_OUT)
                    maxent.weights.reshape(-1, FAN_OUT)[
                        row["slice"] :: slices
                    ] += update


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the offsets of the texts. Each text ends with an empty-string end token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    terminated = pc.if_else(
        pc.equal(trimmed, ""), trimmed, pc.binary_join_element_wise(trimmed, "", " ")
    )
    token_lists = pc.ascii_split_whitespace(terminated)
    return token_lists.flatten(), arrays.lengths_to_offsets(
        pc.list_value_length(token_lists).to_numpy()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, 2 * _BATCH_BYTES):
        tokens, offsets = _tokenize(batch["text"])
        words = pc.dictionary_encode(tokens)
        hints = pc.dictionary_encode(batch["hint"])
        pairs = (
            np.repeat(hints.indices.to_numpy().astype(np.int64), np.diff(offsets)) << 32
            | words.indices.to_numpy()
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        columns = [
            words.dictionary.take(pairs.astype(np.int32)),
            hints.dictionary.take(pairs >> 32),
            counts,
        ]
        yield pa.record_batch(columns, ["word", "hint", "count"])


def _word_hashes(words: pa.Array) -> np.ndarray:
    """Compute a 32-bit hash over all bytes of each word."""
    data, offsets = arrays.byte_view(words)
    hashes = arrays.word_hashes(data, offsets[:-1], offsets[1:])
    # arrays.word_hashes reads only the first and last eight bytes, so rehash longer words in full.
    long_indices = np.flatnonzero(np.diff(offsets) > 16)
    hashes[long_indices] = np.fromiter(
        (
            xxhash.xxh3_64_intdigest(word.encode())
            for word in words.take(long_indices).tolist()
        ),
        "u8",
    )
    return hashes.astype("<u4")


def _encode_texts(
    lexicon: _Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        tokens, offsets = _tokenize(batch["text"])
        words = pc.dictionary_encode(tokens)
        indices = words.indices.to_numpy()
        lexicon_ids = lexicon.numbers(words.dictionary)[indices]
        rare_indices = np.flatnonzero(lexicon_ids == len(lexicon.words))
        rare_offsets = np.searchsorted(rare_indices, offsets)
        positions = rare_indices - np.repeat(offsets[:-1], np.diff(rare_offsets))
        yield pa.record_batch(
            {
                **{name: batch[name] for name in batch.schema.names if name != "text"},
                "text": arrays.as_binary(
                    _word_hashes(words.dictionary)[indices], offsets
                ),
                "bins": arrays.as_binary(lexicon.bins[lexicon_ids], offsets),
                "rare_places": pa.ListArray.from_arrays(
                    rare_offsets, positions.astype(np.int32)
                ),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, tokens.take(rare_indices)
                ),
                "log_counts": np.add.reduceat(
                    lexicon.log_counts[lexicon_ids], offsets[:-1]
                ),
            }
        )


def _decode_batch(batch: pa.RecordBatch) -> tuple[Tokens, np.ndarray]:
    """Decode rows from :func:`_encode_documents` into tokens and an in-vocabulary mask."""
    bins, offsets = arrays.byte_view(batch["bins"])
    bins, is_known = bins.astype(np.intp), np.ones(len(bins), bool)

    def repeat_doc_starts(lists: pa.Array) -> np.ndarray:
        return np.repeat(
            offsets[:-1], pc.list_value_length(lists).fill_null(0).to_numpy()
        )

    is_known[
        repeat_doc_starts(batch["rare_places"])
        + batch["rare_places"].flatten().to_numpy()
    ] = False
    positions, rare_bins = np.divmod(batch["rare_bins"].flatten().to_numpy(), BINS)
    matched_indices = repeat_doc_starts(batch["rare_bins"]) + positions
    bins[matched_indices], is_known[matched_indices] = rare_bins, True
    return (
        Tokens(arrays.byte_view(batch["text"])[0].view("<u4"), bins, offsets),
        is_known,
    )


def _chunk_tokens(tokens: Tokens) -> Iterator[Tokens]:
    """Split the tokens into chunks that fit in the CPU cache, regardless of document length."""
    for start in range(0, len(tokens.words), _TOKENS_PER_CHUNK):
        context_start = max(0, start - HISTORY)
        end = start + _TOKENS_PER_CHUNK
        words = tokens.words[context_start:end]
        yield Tokens(
            words,
            tokens.bins[context_start:end],
            (tokens.borders - context_start).clip(0, len(words)),
            start - context_start,
        )


def _count_features(
    get_maxent: Callable[[], MaxEnt], slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    maxent = get_maxent()
    counts = np.zeros((2, *maxent.weights.shape), np.float32)
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        for chunk in _chunk_tokens(_decode_batch(batch)[0]):
            maxent.count(chunk, counts)
    for slice_id in range(slices):
        slice_counts = counts.reshape(2, -1, FAN_OUT)[:, slice_id::slices]
        yield pa.record_batch(
            {"slice": np.int32([slice_id]), "counts": [slice_counts.tobytes()]}
        )


def _compute_slice_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(np.float64)
    for batch in batches:
        for slice_id, counts in zip(
            batch["slice"].to_pylist(), batch["counts"], strict=True
        ):
            totals[slice_id] += np.frombuffer(counts.as_buffer(), np.float32)
    for slice_id, counts in totals.items():
        yield pa.record_batch(
            {
                "slice": np.int32([slice_id]),
                "step": [compute_weight_update(*counts.reshape(2, -1)).tobytes()],
            }
        )


def _score_texts(
    get_maxent: Callable[[], MaxEnt], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score encoded texts. The model redistributes probability across bins, so it affects only in-vocabulary words."""
    maxent = get_maxent()
    known_mass = maxent.bin_mass.sum()
    log_bin_priors = np.log10(maxent.bin_mass / known_mass)
    log_total = np.log10(known_mass + SMOOTHING)
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        tokens, is_known = _decode_batch(batch)
        doc_starts = tokens.borders[:-1]
        n_tokens = np.diff(tokens.borders)
        n_known = np.add.reduceat(is_known, doc_starts, dtype=np.int64)
        base_scores = (
            batch["log_counts"].to_numpy()
            + (n_tokens - n_known) * np.log10(SMOOTHING)
            - n_tokens * log_total
        )
        log_bin_probs = np.concatenate(
            [maxent.log10_bin_probabilities(chunk) for chunk in _chunk_tokens(tokens)]
        )
        log_ratios = np.where(is_known, log_bin_probs - log_bin_priors[tokens.bins], 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "n_known": n_known,
                "base_score": base_scores,
                "score": base_scores + np.add.reduceat(log_ratios, doc_starts),
            }
        )
