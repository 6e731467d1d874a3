"""Text metrics as column expressions. All are computed per row, without a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from bandfunnel.functions.columns import let

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_MAX_POSITIONS = 1 << 31
_HASH_MASK = (1 << 63) - _MAX_POSITIONS


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, splitting words on ASCII whitespace.

    - ``n_words``: words. ``word_chars``: code points in those words.
    - ``n_symbols``: characters in ``#*$%&|<>``. ``n_capitals``: uppercase letters.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier one.
    - ``n_repeat_words``: words covered by any trigram that occurs more than once in the text.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(_find_adjacent_duplicates(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    sorted_lines = sort_array(
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    )
    return let(
        all_words,
        lambda words: let(sorted_lines, lambda lines: build_metrics(words, lines)),
    )


def _find_adjacent_duplicates(sorted_items: Column) -> Column:
    return F.filter(sorted_items, lambda item, i: item == get(sorted_items, i - 1))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by sorting the n-grams and comparing adjacent ones.

    A first pass sorts packed integers (hash in the high bits, position in the low bits), which leaves only a few
    candidate n-grams to sort as strings.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_position(_: Column, pos: Column) -> Column:
        return xxhash64(*get_ngram(pos)).bitwiseAND(_HASH_MASK) + pos

    def find_candidate_ngrams(sorted_keys: Column) -> Column:
        def shares_hash(key: Column, i: Column) -> Column:
            return (
                least(*[key.bitwiseXOR(get(sorted_keys, i + step)) for step in (-1, 1)])
                < _MAX_POSITIONS
            )

        def unpack_ngram(key: Column) -> Column:
            pos = (key % _MAX_POSITIONS).cast("int")
            return struct(
                concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("place")
            )

        return transform(F.filter(sorted_keys, shares_hash), unpack_ngram)

    def find_duplicate_positions(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == get(ngrams, i - 1).words) | (
                ngram.words == get(ngrams, i + 1).words
            )

        return sort_array(F.filter(ngrams, is_duplicate).place)

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda pos, i: least(pos - get(positions, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    packed_keys = transform(
        F.slice(words, _WINDOW_WORDS, size(words)), pack_hash_and_position
    )
    candidates = let(sort_array(packed_keys), find_candidate_ngrams)
    return let(
        let(sort_array(candidates), find_duplicate_positions), count_covered_words
    )
