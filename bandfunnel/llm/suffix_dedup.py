"""Exact substring deduplication using a sparse suffix array built by a distributed merge sort.

1. Sample suffixes from each text with :mod:`suffix_sampling`. A suffix whose core (prefix) has a unique hash
   cannot be part of a duplicate, so its bytes are never shuffled. This is the duplicate detection of Bingmann,
   Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
2. Each task sorts its remaining suffixes and shuffles them to their buckets as front-coded runs.
3. A loser tree merges each bucket's runs, which also gives the longest common prefix (LCP) of adjacent suffixes.
4. The LCPs and each suffix's lead (the few bytes preceding it) identify exactly which windows are duplicated.

Hashes only determine where bytes are compared. A collision adds work but never changes the result.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain, count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bandfunnel.llm import arrays
from bandfunnel.llm.corpus import (
    KEY_TYPE,
    covered_length,
    select_keyed_rows,
    select_keyed_texts,
    merge_spans,
    spans_or_empty,
    text_or_empty,
)
from bandfunnel.llm.string_merge import front_coded, merge_runs
from bandfunnel.llm.suffix_sampling import SuffixSampler
from bandfunnel.operators.skew import salted_join
from bandfunnel.settings import SHUFFLE_PARTITIONS
from bandfunnel.sources.scratch import materialize, temporary_folder

# Approximate number of suffixes a task sorts or merges in memory at a time.
_SUFFIXES_IN_MEMORY = 1 << 16

# Track only the hottest cores. Each remaining core accounts for a tiny fraction of the suffixes.
_MAX_CROWDED_CORES = 200_000
_SAMPLED_SUFFIXES_OF_CROWDED_CORE = 8

_KEY = {"id": pa.int64(), "digest": pa.int64()}
_SPAN = pa.struct({**_KEY, "begin": pa.int32(), "end": pa.int32()})
_ENTRY = pa.struct(
    {
        "shared": pa.int32(),
        "rest": pa.binary(),
        "lead": pa.binary(),
        **_KEY,
        "start": pa.int32(),
    }
)
_RUN = pa.schema(
    {"bucket": pa.int32(), "entries": pa.list_(_ENTRY), "settled": pa.list_(_SPAN)}
)

# A suffix's content is (bucket, bytes, lead); an occurrence is (document id, digest, start offset).
_Content = tuple[int, bytes, bytes]
_Occurrence = tuple[int | None, int, int]


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, crowded_suffixes: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or are in the same document. Matches never cross documents.
    Null, empty and short texts have nothing removed, long texts are searched in full, and an empty input returns
    no rows. Duplicate rows count as ordinary duplicates, so the text is removed from each of them.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        crowded_suffixes: Approximate number of distinct suffixes that may share a core before they are spread
            across several buckets. Does not affect the result.

    Returns:
        One row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as UTF-8 byte offsets, their
        total length ``n_removed``, ``kept_bytes``, ``kept_text`` (the decoded bytes, without partial characters
        at span boundaries), and the original row as ``document``.
    """
    if min_bytes < 2:
        raise ValueError("a repeat must be at least two bytes long")
    spans = _find_duplicate_spans(
        select_keyed_texts(documents), min_bytes, crowded_suffixes
    )
    text = text_or_empty("document.text")
    remove_spans_udf = arrow_udf(_remove_spans, "struct<bytes: binary, text: string>")
    return (
        select_keyed_rows(documents)
        .join(spans, "key", "left")
        .withColumn(
            "kept",
            remove_spans_udf(
                when(col("spans").isNotNull(), text.cast("binary")), "spans"
            ),
        )
        .select(
            col("key.id").alias("doc_id"),
            octet_length(text).cast("bigint").alias("n_bytes"),
            spans_or_empty().alias("spans"),
            covered_length(spans_or_empty()).alias("n_removed"),
            coalesce("kept.bytes", text.cast("binary")).alias("kept_bytes"),
            coalesce("kept.text", text).alias("kept_text"),
            "document",
        )
    )


def _find_duplicate_spans(
    texts: DataFrame, window_length: int, crowded_suffixes: int
) -> DataFrame:
    """Return the materialized duplicate ``spans`` for each ``key`` that has any."""
    spark = texts.sparkSession
    sampler = SuffixSampler(window_length)
    sample_suffixes = partial(
        sampler.suffixes, _find_hot_cores(texts, sampler, crowded_suffixes)
    )
    with temporary_folder(spark, "suffixes") as temp_dir:
        sampled = texts.mapInArrow(
            sample_suffixes,
            f"key {KEY_TYPE}, core bigint, start int, begin int, end int",
        )
        sampled = materialize(sampled, temp_dir / "chosen")
        periodic = sampled.where(col("core").isNull())
        candidates = sampled.where(col("core").isNotNull())
        duplicate_cores = (
            candidates.groupBy("core").count().where(col("count") > 1).select("core")
        )
        to_sort = materialize(
            salted_join(candidates, duplicate_cores, ["core"], "left_semi"),
            temp_dir / "to_sort",
        )

        num_partitions = SHUFFLE_PARTITIONS.of(spark)
        buckets = num_partitions * (
            to_sort.count() // (num_partitions * _SUFFIXES_IN_MEMORY) + 1
        )
        suffix = struct(
            pmod("core", lit(buckets)).alias("bucket"), "start", "begin", "end"
        )
        # Duplicate rows share a key. Each row joins to the key's suffixes once, so the rows match each other.
        suffixes_by_key = to_sort.groupBy("key").agg(
            sort_array(collect_set(suffix)).alias("suffixes")
        )
        with_texts = salted_join(
            texts, suffixes_by_key, ["key"], keys_from=to_sort.where(col("begin") == 0)
        )
        # A retried task must produce the same runs, since some buckets may have read its first attempt.
        sorted_texts = with_texts.sortWithinPartitions("key")
        runs = sorted_texts.mapInArrow(
            partial(_build_sorted_runs, buckets), from_arrow_schema(_RUN)
        )

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(
                pa.RecordBatch.from_struct_array, _merge_bucket(batches, window_length)
            )

        runs_by_bucket = runs.repartitionById(num_partitions, "bucket").groupBy(
            "bucket"
        )
        spans = runs_by_bucket.applyInArrow(merge, from_arrow_schema(pa.schema(_SPAN)))
        spans = spans.select(struct("id", "digest").alias("key"), "begin", "end")
        return materialize(
            merge_spans(spans.unionByName(periodic.select(*spans.columns)))
        )


def _find_hot_cores(
    texts: DataFrame, sampler: SuffixSampler, crowded_suffixes: int
) -> np.ndarray:
    """Return sorted cores with too many distinct suffixes. Sampling suffices, as they only affect partitioning."""
    fraction = min(1.0, _SAMPLED_SUFFIXES_OF_CROWDED_CORE / crowded_suffixes)
    cores = texts.sample(fraction, seed=0).mapInArrow(
        sampler.possible_cores, "core bigint, content bigint"
    )
    hot_cores = (
        cores.distinct()
        .groupBy("core")
        .count()
        .where(col("count") >= crowded_suffixes * fraction)
    )
    return np.sort(
        hot_cores.orderBy(desc("count"))
        .limit(_MAX_CROWDED_CORES)
        .toArrow()["core"]
        .to_numpy()
    )


def _extract_suffixes(batch: pa.RecordBatch) -> Iterator[tuple[_Content, _Occurrence]]:
    suffixes = zip(
        *(
            column.to_numpy().tolist()
            for column in batch["suffixes"].flatten().flatten()
        ),
        strict=True,
    )
    suffix_counts = pc.list_value_length(batch["suffixes"])
    columns = [
        *batch["key"].flatten(),
        batch["text"].cast(pa.large_binary()),
        suffix_counts,
    ]
    for doc_id, digest, text, suffix_count in zip(
        *(column.to_pylist() for column in columns), strict=True
    ):
        for bucket, start, begin, end in islice(suffixes, suffix_count):
            yield (bucket, text[start:end], text[begin:start]), (doc_id, digest, start)


def _build_sorted_runs(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort suffixes in chunks that fit in memory, emitting one front-coded run per bucket for each chunk.

    Identical suffixes with identical leads are deduplicated map-side, so only one enters the run. Their spans are
    distributed round-robin across all buckets in ``settled``, so a frequent passage does not skew one bucket.
    """
    suffixes = chain.from_iterable(
        map(_extract_suffixes, arrays.split_batches(batches, 1 << 22))
    )
    round_robin = count()
    for chunk in batched(suffixes, _SUFFIXES_IN_MEMORY):
        occurrences, contents, resolved_spans = (
            defaultdict(list),
            defaultdict(list),
            defaultdict(list),
        )
        for content, occurrence in chunk:
            occurrences[content].append(occurrence)
        for content in sorted(occurrences):
            bucket, suffix, lead = content
            contents[bucket].append(content)
            if len(occurrences[content]) > 1:
                for *key, start in dict.fromkeys(occurrences[content]):
                    resolved_spans[next(round_robin) % buckets].append(
                        (*key, start - len(lead), start + len(suffix))
                    )

        bucket_ids = sorted(contents.keys() | resolved_spans.keys())
        entries = [
            _build_run_entries(contents[bucket], occurrences) for bucket in bucket_ids
        ]
        yield pa.record_batch(
            [bucket_ids, entries, [resolved_spans[bucket] for bucket in bucket_ids]],
            schema=_RUN,
        )


def _build_run_entries(
    contents: Sequence[_Content], occurrences: dict[_Content, list[_Occurrence]]
) -> list[tuple]:
    codes = front_coded(suffix for _, suffix, _ in contents)
    return [
        (*code, content[2], *occurrences[content][0])
        for code, content in zip(codes, contents, strict=True)
    ]


def _merge_bucket(
    batches: Iterator[pa.RecordBatch], window_length: int
) -> Iterator[pa.StructArray]:
    """Yield the spans covered by a bucket's duplicate windows, plus those already resolved map-side.

    A very frequent suffix appears once in every run. When the buffered runs exceed the memory limit, they are
    compacted into a single deduplicated run before more are read.
    """
    runs = pa.array([], pa.list_(_ENTRY))
    max_entries = 2 * _SUFFIXES_IN_MEMORY
    for batch in batches:
        yield batch["settled"].flatten().cast(_SPAN)
        runs = pa.concat_arrays([runs, batch["entries"].cast(runs.type)])
        if len(runs.flatten()) > max_entries:
            run, duplicate_spans = _deduplicate_entries(*_merge_sorted_runs(runs))
            yield pa.array(duplicate_spans, _SPAN)
            runs = pa.array([run], runs.type)
            max_entries = max(max_entries, 2 * len(run))

    entries, lcp = _merge_sorted_runs(runs)
    nearest, farthest = _find_duplicate_windows(
        lcp, entries.field("lead").to_pylist(), window_length
    )
    start = entries.field("start").to_numpy()
    columns = [
        entries.field("id"),
        entries.field("digest"),
        start - farthest,
        start - nearest + window_length,
    ]
    yield pa.StructArray.from_arrays(columns, fields=_SPAN).filter(farthest >= 0)


def _merge_sorted_runs(runs: pa.ListArray) -> tuple[pa.StructArray, np.ndarray]:
    """Return the entries of all runs sorted by suffix, and each entry's LCP length with its predecessor."""
    entries = runs.flatten()
    offsets = arrays.lengths_to_offsets(pc.list_value_length(runs).to_numpy())
    codes = list(
        zip(
            entries.field("shared").to_numpy().tolist(),
            entries.field("rest").to_pylist(),
            strict=True,
        )
    )
    merged = merge_runs([codes[begin:end] for begin, end in pairwise(offsets)])
    run_indices, lcp = np.fromiter(merged, np.dtype((np.int32, 2)), len(entries)).T
    # The k-th suffix that the merge took from a run is that run's k-th entry.
    return entries.take(np.argsort(np.argsort(run_indices, kind="stable"))), lcp


def _deduplicate_entries(
    entries: pa.StructArray, shared: np.ndarray
) -> tuple[list[tuple], list[tuple]]:
    """Deduplicate merged entries by suffix and lead. Return one front-coded run and the spans of all duplicates."""
    run, duplicate_spans, span_by_lead = [], set(), {}
    for entry, merged_lcp in zip(entries.to_pylist(), shared.tolist(), strict=True):
        run_lcp, rest, lead, *key, start = entry.values()
        span = (*key, start - len(lead), start + run_lcp + len(rest))
        if rest := rest[merged_lcp - run_lcp :]:
            span_by_lead.clear()
        if lead in span_by_lead:
            duplicate_spans |= {span, span_by_lead[lead]}
        else:
            span_by_lead[lead] = span
            run.append((merged_lcp, rest, lead, *key, start))
    return run, list(duplicate_spans)


def _find_duplicate_windows(
    shared: np.ndarray, leads: Sequence[bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distance from each sorted suffix back to its nearest and farthest duplicate window, or -1 if none.

    The window starting ``lookback`` bytes before a suffix is a duplicate if another suffix shares the first
    ``length - lookback`` bytes and the last ``lookback`` bytes of the lead. Each condition defines a contiguous
    group: the first among the sorted suffixes, the second among the sorted reversed leads.
    """
    reversed_leads = [lead[::-1] for lead in leads]
    lead_order = sorted(range(len(leads)), key=reversed_leads.__getitem__)
    lead_lcp = np.array(
        [code[0] for code in front_coded(map(reversed_leads.__getitem__, lead_order))],
        np.int32,
    )
    lead_rank = np.argsort(np.array(lead_order, np.int64))
    min_lookback = length - np.maximum(shared, np.roll(shared, -1))
    max_lookback = np.maximum(lead_lcp, np.roll(lead_lcp, -1))[lead_rank]

    nearest, farthest = np.full((2, len(leads)), -1, np.int32)
    for lookback in range(max_lookback.max(initial=-1) + 1):
        candidates = np.flatnonzero(
            (min_lookback <= lookback) & (lookback <= max_lookback)
        )
        suffix_group = np.cumsum(shared < length - lookback)[candidates]
        lead_group = np.cumsum(lead_lcp < lookback)[lead_rank[candidates]]
        _, window_ids, counts = np.unique(
            suffix_group << 32 | lead_group, return_inverse=True, return_counts=True
        )
        duplicates = candidates[counts[window_ids] > 1]
        nearest[duplicates[farthest[duplicates] < 0]] = lookback
        farthest[duplicates] = lookback
    return nearest, farthest


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = [None] * len(texts)
    for row_idx in np.flatnonzero(texts.is_valid()).tolist():
        text = texts[row_idx].as_py()
        boundaries = [
            0,
            *chain.from_iterable(span.values() for span in spans[row_idx].as_py()),
            len(text),
        ]
        segments = [text[begin:end] for begin, end in batched(boundaries, 2)]
        cleaned[row_idx] = b"".join(segments), "".join(
            segment.decode(errors="ignore") for segment in segments
        )
    return pa.array(cleaned, pa.struct({"bytes": pa.binary(), "text": pa.string()}))
