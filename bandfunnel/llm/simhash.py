"""Near-duplicate detection using SimHash (Charikar, 2002) and a self-join over binary tries.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance ``d`` match on at least one of
``d + 1`` disjoint bit blocks, so each fingerprint is assigned to one trie per block, keyed by that block's bits.
A trie that is too large for a task is repartitioned on blocks of its remaining bits. Each task self-joins its tries
with :mod:`hamming_trie` and returns a spanning forest of the matches. Connected components then merges the forests.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    pmod,
    struct,
)

from bandfunnel.llm.corpus import select_keyed_rows, select_keyed_texts
from bandfunnel.llm.hamming_trie import find_component_roots
from bandfunnel.operators.components import connected_components
from bandfunnel.operators.skew import lookup_join, salted_join
from bandfunnel.settings import SHUFFLE_PARTITIONS
from bandfunnel.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_VOTE = 65_535
_FINGERPRINTS_PER_TASK = 1 << 16


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text by a bitwise majority vote over its shingle hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint 0. A tied vote leaves the bit unset.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(value.as_py(), shingle_words)
                for value in texts.cast(pa.binary())
            ],
            pa.int64(),
        )

    return compute_fingerprints(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    trie_size: int = 20_000,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Texts are never truncated,
    duplicate rows share a group, and empty input returns no rows. A row with a null id belongs to a group but
    cannot supply its id, so a group containing only such rows has a null ``component_id``.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``.
        trie_size: Maximum number of fingerprints per trie. Does not affect the result.

    Returns:
        One row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id), the row's
        ``key``, and ``leader_key`` (the key of the group's representative row).
    """
    hashed = materialize(
        select_keyed_texts(documents).select(
            "key", simhash("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(col("key.id").isNull().alias("lacks_id"), "key")
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = find_hamming_edges(
        fingerprints.select("fingerprint"), max_distance, trie_size
    )
    roots = connected_components(edges, "fingerprint", "linked").withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    leaders = with_roots.groupBy("root").agg(F.min("first").key.alias("leader_key"))
    with_leaders = salted_join(with_roots.drop("first"), leaders, ["root"])
    doc_id = col("key.id").alias("doc_id")
    component_id = col("leader_key.id").alias("component_id")
    return salted_join(hashed, with_leaders, ["fingerprint"]).select(
        doc_id, "fingerprint", component_id, "key", "leader_key"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`near_duplicate_groups`, with all its columns."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    leaders = groups.where(col("key") == col("leader_key")).select("key")
    # The texts are shuffled only once: the join reuses the partitioning from dropDuplicates.
    return (
        select_keyed_rows(documents)
        .dropDuplicates(["key"])
        .join(leaders.distinct(), "key")
        .select("document.*")
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, trie_size: int
) -> DataFrame:
    """Return (``fingerprint``, ``linked``) edges that form the same components as all pairs within ``max_distance``.

    Args:
        fingerprints: DataFrame of distinct ``fingerprint`` values.
    """
    members = reduce(
        DataFrame.union,
        _partition_into_tries(
            fingerprints, max_distance, max(trie_size, 1 << max_distance)
        ),
    )
    num_tasks = max(
        SHUFFLE_PARTITIONS.of(members.sparkSession),
        members.count() // _FINGERPRINTS_PER_TASK + 1,
    )

    def join_tries(table: pa.Table) -> pa.Table:
        values, masks, prefixes = (
            table[name].to_numpy().view(np.uint64)
            for name in ("fingerprint", "mask", "bits")
        )
        order = np.lexsort([values, prefixes, masks])
        values = values[order]
        boundaries = (
            np.flatnonzero(np.diff(masks[order]) | np.diff(prefixes[order])) + 1
        )
        roots = values[
            find_component_roots(
                values, np.concatenate([[0], boundaries, [len(values)]]), max_distance
            )
        ]
        edges = pa.table(
            {"fingerprint": values.view(np.int64), "linked": roots.view(np.int64)}
        )
        return edges.filter(values != roots)

    by_task = members.withColumn(
        "task", pmod(F.hash("mask", "bits"), lit(num_tasks))
    ).groupBy("task")
    return by_task.applyInArrow(join_tries, "fingerprint bigint, linked bigint")


def _partition_into_tries(
    fingerprints: DataFrame, max_distance: int, trie_size: int
) -> Iterator[DataFrame]:
    """Yield fingerprint-to-trie assignments. Fingerprints in a trie have the same ``bits`` under its ``mask``."""
    members, masks = fingerprints.withColumn("mask", lit(0).cast("bigint")), [0]
    while masks:
        expansions = (
            (lit(mask).cast("bigint"), lit(_expand_mask(mask, max_distance + 1)))
            for mask in masks
        )
        members = members.withColumn(
            "mask", explode(create_map(*chain(*expansions))[col("mask")])
        )
        members = members.select(
            "mask",
            col("fingerprint").bitwiseAND(col("mask")).alias("bits"),
            "fingerprint",
        )
        if masks != [0]:
            # Deduplicate, since different masks can expand to the same mask.
            members = members.distinct()
        oversized = materialize(
            members.groupBy("mask", "bits")
            .count()
            .where(col("count") > trie_size)
            .drop("count")
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            yield members
            return
        yield lookup_join(members, oversized, ["mask", "bits"], "left_anti")
        members = materialize(
            lookup_join(members, oversized, ["mask", "bits"], "left_semi")
        )


def _expand_mask(mask: int, num_blocks: int) -> np.ndarray:
    """Split the unset bits of ``mask`` into ``num_blocks`` blocks and return the mask ORed with each block."""
    unset_bits = [bit for bit in np.left_shift(1, np.arange(64)) if not bit & mask]
    return np.array(
        [
            np.bitwise_or.reduce(block) | mask
            for block in np.array_split(unset_bits, num_blocks)
        ]
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(hashes, _SHINGLES_PER_VOTE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch) // 8
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)
