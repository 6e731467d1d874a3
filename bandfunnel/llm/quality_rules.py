"""Quality rules with adaptive thresholds per language and source, implemented in pure Spark SQL.

Normal signal ranges vary across a corpus: code is full of symbols, and German has long words. Each signal
therefore gets a quantile sketch per language and source, and a document fails if it is an outlier relative to
its group's quartiles. Small groups fall back to the merged sketch of their language, then of the whole corpus.
"""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from bandfunnel.functions.columns import explode_rows, alias_columns
from bandfunnel.llm import quantile_sketch
from bandfunnel.llm.corpus import row_key, text_or_empty
from bandfunnel.llm.text_measures import compute_text_metrics
from bandfunnel.operators.skew import lookup_join, salted_join
from bandfunnel.sources.scratch import materialize


class Rule(NamedTuple):
    """An outlier check that puts an upper bound on a signal, and also a lower bound if ``two_sided``.

    Attributes:
        signal: Non-negative SQL expression over the columns of :func:`compute_text_metrics`.
        tolerance: Minimum margin between a quartile and its threshold. Without it, a group that normally has
            no symbols would reject every document containing even one.
    """

    name: str
    signal: str
    tolerance: float
    two_sided: bool = False


RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", 1.5, two_sided=True),
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.15),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.4),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.4),
)

_QUARTILES = {"lower": 0.25, "upper": 0.75}


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_words: int = 50,
    spreads: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Compute each document's text metrics and check them against the thresholds for its language and source.

    A document fails the base rules if it has fewer than ``min_words`` words (including null and empty texts), or
    if over half of its words are in repeated n-grams. Such documents are rejected and excluded from threshold
    estimation. A null language or source is a regular group value, thresholds are inclusive, and texts are never
    truncated. Duplicate rows are counted and returned individually. Empty input returns no rows.

    Args:
        documents: DataFrame with ``doc_id``, ``text``, ``lang`` and ``source``.
        spreads: Margin between a quartile and its threshold, as a multiple of the interquartile range (IQR).
        min_group_size: Minimum number of documents a group needs to get its own thresholds.

    Returns:
        One row per input row: ``doc_id``, the counts from :func:`compute_text_metrics`, ``base_failed``, the names
        of the ``failed_rules``, ``kept``, and the original row as ``document``.
    """
    key_cols = [
        row_key(),
        struct("lang", "source")
        .cast("struct<lang: string, source: string>")
        .alias("group"),
    ]
    metrics = materialize(
        documents.select(
            *key_cols, inline(array(compute_text_metrics(text_or_empty())))
        )
    )
    metric_cols = metrics.columns[2:]
    base_failed = (col("n_words") < min_words) | (
        2 * col("n_repeat_words") > col("n_words")
    )
    metrics = metrics.withColumn("base_failed", base_failed)

    quartiles = group_quartiles(metrics, rules, min_group_size)
    failed_rules = array_compact(
        array(*[when(_violates_rule(rule, spreads), rule.name) for rule in rules])
    )
    evaluated = (
        lookup_join(metrics, quartiles, ["group"])
        .withColumn("failed_rules", failed_rules)
        .drop("quartiles")
    )
    keyed_docs = documents.select(*key_cols, struct("*").alias("document"))
    return salted_join(
        keyed_docs,
        evaluated.dropDuplicates(["key", "group"]),
        ["key", "group"],
        keys_from=metrics,
    ).select(
        col("key.id").alias("doc_id"),
        *metric_cols,
        "base_failed",
        "failed_rules",
        (~col("base_failed") & (size("failed_rules") == 0)).alias("kept"),
        "document",
    )


def group_quartiles(
    metrics: DataFrame, rules: Sequence[Rule], min_group_size: int
) -> DataFrame:
    """Return the ``quartiles`` to use for each ``group``, as a map from rule name to ``lower`` and ``upper``."""
    signals = explode_rows(
        {"rule": rule.name, "value": expr(rule.signal).cast("double")} for rule in rules
    )
    values = metrics.where(~col("base_failed")).select("group", signals)
    language = struct("group.lang").alias("language")
    sketches = materialize(
        quantile_sketch.build_sketches(values, ["group", "rule"], "value")
    ).select("*", language)

    def estimate_quartiles(keys: Sequence[str], min_count: int) -> DataFrame:
        merged = quantile_sketch.merge_sketches(sketches, [*keys, "rule"])
        by_rule = quantile_sketch.estimate_quantiles(
            merged, [*keys, "rule"], _QUARTILES
        ).where(col("count") >= min_count)
        return by_rule.select(
            *keys, struct("rule", struct(*_QUARTILES).alias("quartiles")).alias("entry")
        )

    groups = metrics.select("group").distinct().select("group", language)
    for level in ("group", "language"):
        entries = (
            estimate_quartiles([level], min_group_size)
            .groupBy(level)
            .agg(collect_list("entry").alias(f"of_{level}"))
        )
        groups = lookup_join(groups, materialize(entries), [level], "left")
    # Safe to collect: one row per rule.
    corpus_entries = [
        (lit(rule), struct(*alias_columns(quartiles.asDict())))
        for ((rule, quartiles),) in estimate_quartiles([], 1).collect()
    ]
    quartile_map = map_from_entries(coalesce("of_group", "of_language"))
    return materialize(
        groups.select(
            "group",
            coalesce(quartile_map, create_map(*chain(*corpus_entries))).alias(
                "quartiles"
            ),
        )
    )


def _violates_rule(rule: Rule, spreads: float) -> Column:
    lower, upper = (col("quartiles")[rule.name][name] for name in _QUARTILES)
    margin = greatest(spreads * (upper - lower), lit(rule.tolerance))
    signal = expr(rule.signal)
    return (signal > upper + margin) | (lit(rule.two_sided) & (signal < lower - margin))
