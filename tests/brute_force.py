"""Brute-force reference implementations of the graph and market basket algorithms."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations


def group_by_key(pairs: Iterable[tuple[Hashable, Hashable]]) -> dict[Hashable, set]:
    """Group key-value pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def components(edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the graph's connected components as sets of nodes."""
    groups: list[set[int]] = []
    for edge in edges:
        overlapping = [group for group in groups if not group.isdisjoint(edge)]
        groups = [group for group in groups if group.isdisjoint(edge)]
        groups.append(set(edge).union(*overlapping))
    return groups


def frequent_pairs(
    baskets: Iterable[set[int]], min_count: float
) -> dict[tuple[int, int], int]:
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return {pair: count for pair, count in counts.items() if count >= min_count}


def frequent_sets(
    baskets: list[set[int]], min_count: float
) -> dict[tuple[int, ...], int]:
    """Mine frequent itemsets level by level from pairs, extending each with a higher item id."""
    itemsets, level = {}, frequent_pairs(baskets, min_count)
    while level:
        itemsets |= level
        matches = [
            (items, basket)
            for items in level
            for basket in baskets
            if basket >= set(items)
        ]
        counts = Counter(
            (*items, item)
            for items, basket in matches
            for item in basket
            if item > items[-1]
        )
        level = {
            candidate: count
            for candidate, count in counts.items()
            if count >= min_count
        }
    return itemsets
