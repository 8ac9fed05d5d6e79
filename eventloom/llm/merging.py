"""Byte-pair merging with a heap over a linked list of symbols."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush

#: Symbols are numbers from 0 to ``WIDE`` - 1, or -1 for one that joins no other; ``a * WIDE + b`` stands for a pair.
WIDE = 1 << 20
#: Heap entries are a pair's rank and the place of its first symbol, in one number.
PLACE = 32
PLACES = (1 << PLACE) - 1


def merge(symbols: Sequence[int], ranks: Mapping[int, int], joined: Mapping[int, int]) -> tuple[list[int], int]:
    """Join adjacent symbols, lowest rank first and leftmost among equals, until none can be joined.

    ``ranks`` has the rank of each pair that can be joined, and ``joined`` the symbol
    that it becomes.  Returns the symbols, with -2 where one was absorbed by its left
    neighbour, and the number of merges.
    """
    parts, rank = list(symbols), ranks.get
    n, merges = len(parts), 0
    current = [rank(a * WIDE + b) for a, b in zip(parts, parts[1:])]  # rank of the pair that starts at each place
    heap = [r << PLACE | i for i, r in enumerate(current) if r is not None]
    if not heap:
        return parts, 0
    heapify(heap)
    current.append(None)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while heap:
        entry = heappop(heap)
        i = entry & PLACES
        if current[i] != entry >> PLACE:
            continue  # one of the two has been merged since
        j = after[i]
        parts[i] = symbol = joined[parts[i] * WIDE + parts[j]]
        parts[j], current[j] = -2, None
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            current[i] = r = rank(symbol * WIDE + parts[k])
            if r is not None:
                heappush(heap, r << PLACE | i)
        else:
            current[i] = None
        h = before[i]
        if h >= 0:
            current[h] = r = rank(parts[h] * WIDE + symbol)
            if r is not None:
                heappush(heap, r << PLACE | h)
    return parts, merges
