"""Check frequent itemset mining against brute-force counts of every combination."""

import random
from collections import Counter

import pytest

from mostrador.models.baskets import frequent_product_sets
from mostrador.operators.itemsets import Baskets
from tests.brute_force import frequent_pairs, frequent_sets, group_by_key
from tests.compare import run_sql, sorted_tuples
from tests.made_up import make_df


def basket_rows(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, "basket long, item long", rows + rows[::3])


@pytest.mark.parametrize("needed", [1, 4])
def test_pair_counts_are_exact_when_large_baskets_are_sliced_or_masked(
    spark, as_if_large, needed
):
    rng = random.Random(needed)
    sizes = [1, 2, 3, 5] * 30 + [9, 20, 30, 40, 50, 60]
    baskets = [set(rng.sample(range(-10, 60), size)) for size in sizes]
    baskets[-1] |= set(range(1000, 1100))
    item_counts = Counter(item for basket in baskets for item in basket)
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in frequent_pairs(baskets, needed).items()
    ]
    miner = Baskets(basket_rows(spark, baskets), needed, items_per_slice=8)
    assert miner.count == len(baskets)
    assert sorted_tuples(miner.frequent_pairs()) == sorted(expected)


def test_itemsets_have_no_size_limit_and_require_min_support(spark, as_if_large):
    baskets = [set(range(6))] * 3 + [{0, 1, 7, 8}] * 2 + [{item} for item in range(25)]
    miner = Baskets(basket_rows(spark, baskets), min_baskets=2, min_share=0.1)
    actual = {
        tuple(items): count for items, count in sorted_tuples(miner.frequent_sets())
    }
    assert actual == frequent_sets(baskets, 3)
    assert tuple(range(6)) in actual


def test_frequent_product_sets(spark, any_source):
    baskets = list(
        group_by_key(sorted_tuples(run_sql(any_source, "FROM basket_items"))).values()
    )
    counts = frequent_sets(baskets, max(5, len(baskets) / 2000))
    expected = [
        (list(items), len(items), n, n / len(baskets)) for items, n in counts.items()
    ]
    assert sorted_tuples(frequent_product_sets(spark, any_source)) == sorted(expected)
