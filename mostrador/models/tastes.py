"""Cluster buyers into latent classes ("tastes") by purchase history.

Each class is a distribution over products, and together they form a multinomial mixture fitted by
tempered expectation maximisation (EM). An iteration is linear in the number of purchases, with no
pairwise comparison of buyers or products. The model is a table with one row per product that is
joined to the purchases, so it scales to any catalogue size.

Purchases are shuffled only once, into blocks of buyers. Each iteration shuffles to each block the
model rows for its products, and the block produces one row of partial counts per product.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators.joins import lookup
from mostrador.operators.salting import HotKeys, hot_keys
from mostrador.session import stage, stage_measured

NUM_LATENT_CLASSES = 16

# With more buyers, classes start out more similar and take longer to separate. The tolerance is
# therefore relative: stop when the change in counts falls to this fraction of its peak.
CONVERGENCE_TOLERANCE = 0.2
MAX_ITERATIONS = 200

# Inverse temperature. Damps noisy early likelihoods so buyers do not stick to their initial class.
TEMPERING = 0.45

# Pseudo-count added to each class, distributed in proportion to overall product popularity.
PRIOR_PURCHASES = 2000

# Fixed-point scales for memberships and log-probabilities, so their sums are exact in any order.
PARTS = 1024
LOG_PARTS = 1 << 20

# Larger blocks reduce model replication, but a task holds one row per buyer in its block.
BLOCK_PURCHASES = 500_000


class ConvergenceError(RuntimeError):
    """Raised when the model does not converge within the iteration limit."""


class _PurchaseBlocks(NamedTuple):
    """Purchases with one partition per `block`, and the distinct products in each block."""

    purchases: DataFrame
    products: DataFrame
    partitions: int
    hot_buyers: HotKeys


def fit_buyer_tastes(
    purchases: DataFrame, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit the mixture and return each buyer's latent class (`taste`) and number of `purchases`.

    The input must be staged, distinct rows of `idcliente` and `idcatalogo`. The result is staged.
    Raises `ConvergenceError` if the model does not converge within `max_passes` iterations.
    """
    with _partition_into_blocks(purchases) as blocks:
        initial_share_expr = f"if(pmod(xxhash64(idcliente), {NUM_LATENT_CLASSES}) = #, {PARTS}, 0) AS share_#"
        shares = blocks.purchases.selectExpr(
            "idcatalogo", *_expand_per_taste(initial_share_expr)
        )
        counts, totals = _product_counts(shares)
        max_delta = 0
        for _ in range(max_passes):
            memberships = _memberships(_log_likelihoods(blocks, counts, totals))
            shares = blocks.purchases.join(
                memberships.hint("shuffle_hash"), ["block", "idcliente"]
            )
            counts, totals = _product_counts(shares, counts)
            max_delta = max(max_delta, totals["moved"])
            if totals["moved"] <= CONVERGENCE_TOLERANCE * max_delta:
                best_class_expr = f"int(array_position(array({', '.join(_expand_per_taste('fit_#'))}), best) - 1)"
                log_likelihoods = _log_likelihoods(blocks, counts, totals)
                buyer_classes = log_likelihoods.selectExpr(
                    "idcliente", "purchases", f"{best_class_expr} AS taste"
                )
                return stage(buyer_classes.distinct())
    raise ConvergenceError(f"the tastes have not settled in {max_passes} passes")


@contextmanager
def _partition_into_blocks(purchases: DataFrame) -> Iterator[_PurchaseBlocks]:
    """Partition purchases into blocks by buyer, salting hot buyers across all blocks.

    Joins and aggregations whose keys include `block` then avoid reshuffling the purchases. They
    are persisted because the planner would not know a staged table's partitioning and sort order.
    """
    parallelism = purchases.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(purchases.count() / BLOCK_PURCHASES))
    hot_buyers = hot_keys(purchases, "idcliente")
    salt = F.when(F.col("idcliente").isin(*hot_buyers), F.col("idcatalogo"))
    partitioned = (
        purchases.withColumn(
            "block", F.pmod(F.hash("idcliente", salt), F.lit(num_partitions))
        )
        .repartitionById(num_partitions, "block")
        .sortWithinPartitions("block", "idcatalogo")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        products = stage(partitioned.select("block", "idcatalogo").distinct())
        yield _PurchaseBlocks(partitioned, products, num_partitions, hot_buyers)
    finally:
        partitioned.unpersist()


def _expand_per_taste(template: str) -> list[str]:
    return [
        template.replace("#", str(class_id)) for class_id in range(NUM_LATENT_CLASSES)
    ]


def _product_counts(
    shares: DataFrame, previous_counts: DataFrame | None = None
) -> tuple[DataFrame, dict]:
    """Return weighted counts per product and class, plus class totals and L1 change (`moved`)."""
    rows = shares.selectExpr(
        "idcatalogo",
        *_expand_per_taste("share_#"),
        *_expand_per_taste("0L AS earlier_#"),
    )
    if previous_counts is not None:
        zero_shares = ["0L"] * NUM_LATENT_CLASSES
        rows = rows.union(
            previous_counts.selectExpr(
                "idcatalogo", *zero_shares, *_expand_per_taste("count_#")
            )
        )
    sum_exprs = _expand_per_taste("sum(share_#) AS count_#")
    delta_expr = " + ".join(_expand_per_taste("abs(sum(share_#) - sum(earlier_#))"))
    counts = rows.groupBy("idcatalogo").agg(
        *map(F.expr, [*sum_exprs, f"{delta_expr} AS moved"])
    )
    totals = {name: F.expr(f"ifnull(sum({name}), 0)") for name in counts.columns[1:]}
    return stage_measured(counts, **totals)


def _log_likelihoods(
    blocks: _PurchaseBlocks, counts: DataFrame, totals: dict
) -> DataFrame:
    """Compute each buyer's total log-likelihood per class, and the maximum (`best`).

    Returns one row per block and buyer.
    """
    class_totals = [totals[name] for name in _expand_per_taste("count_#")]
    prior = PRIOR_PURCHASES * PARTS
    pseudo_count_expr = f"({' + '.join(_expand_per_taste('count_#'))}) * {prior / max(sum(class_totals), 1)}D AS imagined"
    log_prob_exprs = [
        f"bigint({LOG_PARTS} * ln((count_{class_id} + imagined) / {class_total + prior})) AS log_{class_id}"
        for class_id, class_total in enumerate(class_totals)
    ]
    model = counts.selectExpr("*", pseudo_count_expr).selectExpr(
        "idcatalogo", *log_prob_exprs
    )
    block_model = lookup(blocks.products, model, "idcatalogo", how="inner")
    partitioned_model = block_model.repartitionById(blocks.partitions, "block")
    log_likelihoods = (
        blocks.purchases.join(partitioned_model.hint("merge"), ["block", "idcatalogo"])
        .groupBy("block", "idcliente")
        .agg(
            *map(
                F.expr,
                ["count(*) AS purchases", *_expand_per_taste("sum(log_#) AS fit_#")],
            )
        )
    )
    if blocks.hot_buyers:
        log_likelihoods = _sum_across_blocks(log_likelihoods, blocks.hot_buyers)
    return log_likelihoods.selectExpr(
        "*", f"greatest({', '.join(_expand_per_taste('fit_#'))}) AS best"
    )


def _sum_across_blocks(log_likelihoods: DataFrame, hot: HotKeys) -> DataFrame:
    """Replace each hot buyer's per-block partial sums with totals across all blocks."""
    sum_columns = ["purchases", *_expand_per_taste("fit_#")]
    hot_buyer_totals = (
        log_likelihoods.filter(F.col("idcliente").isin(*hot))
        .groupBy("idcliente")
        .agg(*(F.sum(name).alias(f"whole_{name}") for name in sum_columns))
    )
    # Safe to broadcast: there is only one row per hot buyer.
    return log_likelihoods.join(
        F.broadcast(hot_buyer_totals), "idcliente", "left"
    ).select(
        "block",
        "idcliente",
        *(F.coalesce(f"whole_{name}", name).alias(name) for name in sum_columns),
    )


def _memberships(log_likelihoods: DataFrame) -> DataFrame:
    weight_exprs = _expand_per_taste(
        f"exp((fit_# - best) * {TEMPERING / LOG_PARTS}D) AS weight_#"
    )
    share_exprs = _expand_per_taste(f"bigint(rint({PARTS} * weight_# / total)) share_#")
    return (
        log_likelihoods.selectExpr("block", "idcliente", *weight_exprs)
        .selectExpr("*", f"{' + '.join(_expand_per_taste('weight_#'))} AS total")
        .selectExpr("block", "idcliente", *share_exprs)
    )
