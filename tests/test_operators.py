"""Tests for the relational operators, checked against plain Python equivalents."""

import random
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from mostrador.operators.joins import (
    DuplicateKeyError,
    checked_lookup,
    hashed_lookup,
    join_group_aggregates,
    skewed_semi_join,
    lookup,
)
from mostrador.operators.ordering import (
    number_rows,
    add_quantile_scores,
    add_running_totals,
)
from mostrador.operators.selection import first_per_key, last_per_key, top_rows
from mostrador.operators.series import fill_missing_days, lag_months
from mostrador.operators.subtotals import rollup_with_depth
from tests.compare import largest_task_share, sorted_tuples
from tests.made_up import make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on one key, and scale AQE thresholds to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    ids_df = spark.range(90_000, numPartitions=16)
    return ids_df.selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS payload"
    )


def test_lookup_preserves_rows_and_does_not_match_null_keys(spark):
    df = make_df(spark, "key long", [(1,), (1,), (2,), (-(2**63),), (None,)])
    lookup_df = make_df(
        spark,
        "key long, name string",
        [(1, "one"), (-(2**63), "least"), (None, "none")],
    )
    expected = [(-(2**63), "least"), (1, "one"), (1, "one"), (2, None), (None, None)]
    assert sorted_tuples(lookup(df, lookup_df, "key")) == expected


def test_checked_lookup_rejects_duplicates_from_partial_join_key(spark):
    sales_df = make_df(spark, "customer long, branch int", [(1, 2)])
    terms_df = make_df(
        spark,
        "customer long, branch int, quota int",
        [(1, 1, 5), (1, 2, 7), *[(1, None, 0)] * 2],
    )
    assert sorted_tuples(checked_lookup(sales_df, terms_df, "customer", "branch")) == [
        (1, 2, 7)
    ]
    with pytest.raises(DuplicateKeyError, match="'customer': 1, 'copies': 4"):
        checked_lookup(sales_df, terms_df.drop("branch"), "customer")


def test_skewed_semi_join_does_not_duplicate_rows(spark):
    left_df = make_df(spark, "key long", [(1,), (1,), (2,), (None,)])
    right_df = make_df(spark, "key long", [(1,), (1,), (1,), (None,)])
    assert sorted_tuples(skewed_semi_join(left_df, right_df, "key")) == [(1,), (1,)]


@pytest.mark.parametrize(
    ("join", "kind"), [(lookup, "bigint"), (hashed_lookup, "string")]
)
def test_hot_key_is_split_when_lookup_table_is_aggregated(skewed, join, kind):
    df = skewed.withColumn("key", F.col("key").cast(kind))
    lookup_df = df.groupBy("key").count()
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_task_share(join(df, lookup_df, "key")) < 0.1


def test_hot_key_is_split_when_lookup_table_comes_from_another_lookup(spark, skewed):
    keys_df = spark.range(1000).toDF("key")
    lookup_df = lookup(
        keys_df.withColumn("name", F.lit("x")),
        keys_df.withColumn("rank", -keys_df.key),
        "key",
    )
    assert largest_task_share(lookup(skewed, lookup_df, "key")) < 0.1


def test_first_and_last_per_key_return_full_rows_and_break_ties(spark):
    df = make_df(
        spark,
        "key int, rank int, name string",
        [(1, 2, "b"), (1, 2, "c"), (1, None, "z"), (None, 1, None), (None, 3, "a")],
    )
    assert sorted_tuples(first_per_key(df, ["key"], ["rank"])) == [
        (1, None, "z"),
        (None, 1, None),
    ]
    last_df = last_per_key(df, ["key"], ["rank"], F.count("*").alias("rows"))
    assert sorted_tuples(last_df) == [(1, 2, "c", 3), (None, 3, "a", 2)]


def test_top_rows_are_ranked_in_order(spark):
    top_df = top_rows(
        spark.range(100, numPartitions=4), 2, [F.desc("id")], rank="place"
    )
    assert sorted_tuples(top_df) == [(1, 99), (2, 98)]


@pytest.mark.parametrize("count", [0, 1, 500])
def test_rows_are_numbered_and_sorted_globally(spark, count):
    values = random.Random(count).choices([None, *range(40)], k=count)
    df = make_df(spark, "value int", [(value,) for value in values])
    numbered_rows = number_rows(df, [F.desc_nulls_last("value")]).collect()
    sorted_values = sorted(values, key=lambda value: (value is None, -(value or 0)))
    assert [tuple(row) for row in numbered_rows] == list(
        enumerate(sorted_values, start=1)
    )


def test_number_rows_distributes_duplicates_across_tasks(spark):
    df = spark.range(6000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, -1, id) AS value"
    )
    numbered_df = number_rows(df, [F.col("value")])
    assert largest_task_share(numbered_df) < 0.25
    assert sorted_tuples(numbered_df) == list(
        enumerate([-1] * 3000 + list(range(1, 6000, 2)), start=1)
    )


def test_running_totals_span_partitions_and_reset_per_group(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaab"), position, rng.randint(-9, 9)) for position in range(300)
    ]
    expected = []
    for group in "ab":
        group_rows = [row for row in rows if row[0] == group]
        totals = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running, totals[-1])
            for row, running in zip(group_rows, totals, strict=True)
        ]
    df = make_df(spark, "name string, place int, value int", rows)
    totals_df = add_running_totals(
        df, "name", [F.col("place")], {"value": F.col("value")}
    )
    assert sorted_tuples(totals_df) == expected


@pytest.mark.parametrize(
    "values", [[7], [1, 2, 3], [5] * 9, [0] * 30 + list(range(-20, 50))]
)
def test_quantile_scores_count_strictly_lower_values(spark, values):
    df = make_df(spark, "merit int", [(value,) for value in values])
    lower_counts = {value: sum(other < value for other in values) for value in values}
    expected = [
        (value, 1 + 5 * lower_counts[value] // len(values)) for value in sorted(values)
    ]
    assert (
        sorted_tuples(add_quantile_scores(df, {"score": F.col("merit")}, grades=5))
        == expected
    )


def test_fill_missing_days_uses_global_date_range_for_each_series(spark):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    rows = [("a", days[0], 4), (None, days[2], 6)]
    filled_df = fill_missing_days(
        make_df(spark, "name string, day date, sold long", rows), "day", ["name"]
    )
    assert [row[2] for row in sorted_tuples(filled_df)] == [4, 0, 0, 0, 0, 6]


def test_lag_months_returns_null_for_missing_month(spark):
    rows = [(date(2024, 12, 1), 1), (date(2025, 1, 1), 2), (date(2025, 3, 1), 3)]
    df = make_df(spark, "month date, sold int", rows)
    lagged_df = df.select("sold", lag_months("sold", 1, "month"))
    assert sorted_tuples(lagged_df) == [(1, None), (2, 1), (3, None)]


def test_rollup_depth_distinguishes_subtotals_from_null_values(spark):
    df = make_df(spark, "name string", [("a",), (None,), (None,)])
    expected = [(0, None, 3), (1, "a", 1), (1, None, 2)]
    assert sorted_tuples(rollup_with_depth(df, ["name"], F.count("*"))) == expected


def test_aggregation_after_lookup_needs_no_extra_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("id % 10 AS key")
    lookup_df = spark.range(10).toDF("key")
    lookup(df, lookup_df.withColumn("value", -lookup_df.key), "key").groupBy(
        "key"
    ).sum().explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_join_group_aggregates_distributes_large_groups_across_tasks(skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    counts_df = skewed.groupBy("key").agg(F.count("*").alias("n_rows"))
    joined_df = join_group_aggregates(skewed, counts_df, "key", spread=["payload"])
    assert largest_task_share(joined_df) < 0.15
    assert sorted_tuples(joined_df) == sorted_tuples(skewed.join(counts_df, "key"))
