"""Front coding and k-way merging of sorted string runs.

The merge uses a loser tree that tracks longest common prefix (LCP) lengths to avoid comparing a prefix twice.
See Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from collections.abc import Iterable, Iterator, Sequence

# The LCP length with the previous string, and the remaining suffix.
FrontCoded = tuple[int, bytes]

# Sentinel LCP length for an exhausted run. It loses every comparison.
_ENDED = -1


def shared_length(one: bytes, other: bytes, start: int = 0) -> int:
    """Return the LCP length of two strings, assuming their first ``start`` bytes are equal."""
    end = min(len(one), len(other))
    if start == end or one[start] != other[start]:
        return start
    diff_bits = int.from_bytes(one[start:end]) ^ int.from_bytes(other[start:end])
    return end - (diff_bits.bit_length() + 7) // 8


def front_coded(strings: Iterable[bytes]) -> Iterator[FrontCoded]:
    """Front-code sorted strings, yielding each one's LCP length with its predecessor and the remaining suffix."""
    previous = b""
    for string in strings:
        lcp = shared_length(previous, string)
        yield lcp, string[lcp:]
        previous = string


def merge_runs(runs: Sequence[Iterable[FrontCoded]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs, yielding each string's run index and its LCP length with the previous merged string.

    Each node stores the loser of its comparison and the loser's LCP length with the winner. When a winner is
    emitted, every node on its path has an LCP length relative to it, as does its successor via front coding. The
    longer LCP wins without a byte comparison. Bytes are compared only on ties, starting after the common prefix.
    """
    readers = [iter(run) for run in runs]
    heads = [b""] * len(readers)

    def advance(run_index: int) -> tuple[int, int]:
        lcp, suffix = next(readers[run_index], (_ENDED, b""))
        heads[run_index] = heads[run_index][:lcp] + suffix
        return run_index, lcp

    def compare_heads(
        first: tuple[int, int], second: tuple[int, int]
    ) -> tuple[tuple[int, int], tuple[int, int]]:
        if first[1] != second[1] or first[1] == _ENDED:
            return (first, second) if first[1] > second[1] else (second, first)
        left, right = heads[first[0]], heads[second[0]]
        lcp = shared_length(left, right, first[1])
        if left[lcp : lcp + 1] <= right[lcp : lcp + 1]:
            return first, (second[0], lcp)
        return second, (first[0], lcp)

    if not readers:
        return
    losers = [(0, _ENDED)] * len(readers)
    winners = losers + [advance(run_index) for run_index in range(len(readers))]
    for node in range(len(readers) - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1]
    while winner[1] != _ENDED:
        yield winner
        node = (len(readers) + winner[0]) // 2
        winner = advance(winner[0])
        while node:
            winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
