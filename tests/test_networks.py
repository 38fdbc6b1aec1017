"""Test connected components and the derived customer groups against a brute-force search."""

import random
import re
from itertools import combinations

import pytest

from mostrador.customers.networks import (
    distributor_networks,
    duplicate_customer_clusters,
)
from mostrador.operators.components import connected_components
from tests.brute_force import components, group_by_key
from tests.compare import run_sql, sorted_tuples
from tests.made_up import make_df

RNG = random.Random(5)
GRAPHS = {
    "chain": [(node, node + 1) for node in range(300)],
    "hub": [(0, node) for node in range(1, 100)]
    + [(500, 501), (501, 500), (7, 7), (900, 900)],
    "scattered": [(RNG.randrange(-200, 200), RNG.randrange(200)) for _ in range(200)],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_components_span_batches_and_tasks(spark, as_if_large, graph):
    edges_df = make_df(spark, "a long, b long", GRAPHS[graph])
    labels = sorted_tuples(connected_components(edges_df, links_per_batch=50))
    nodes_by_component = group_by_key((component, node) for node, component in labels)
    expected = components((a, b) for a, b in GRAPHS[graph] if a != b)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert len(labels) == sum(map(len, expected))
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_duplicate_customers(spark, any_source):
    accounts = sorted_tuples(
        run_sql(any_source, "SELECT id, email, telefono FROM clientes_full")
    )
    paid_sales_sql = "SELECT idcliente_full, sale_day FROM paid_sales"
    purchase_dates = group_by_key(sorted_tuples(run_sql(any_source, paid_sales_sql)))
    contacts = []
    for account, email, phone in accounts:
        digits = re.sub("[^0-9]", "", phone or "")
        if "@" in (email or ""):
            contacts.append((email.strip(" ").encode().lower(), account))
        if len(digits) == 10 and int(digits):
            contacts.append((digits, account))
    edges = [
        pair
        for account_ids in group_by_key(contacts).values()
        for pair in combinations(account_ids, 2)
    ]

    expected = []
    for cluster in components(edges + [(account, account) for account, *_ in accounts]):
        first_purchase_date = min(
            (day for member in cluster for day in purchase_dates[member]), default=None
        )
        expected += [
            (member, min(cluster), len(cluster), first_purchase_date)
            for member in cluster
        ]
    assert sorted_tuples(duplicate_customer_clusters(spark, any_source)) == sorted(
        expected
    )


def test_distributor_networks(spark, any_source):
    edges_sql = """
        SELECT DISTINCT seller.id, buyer.id
        FROM ventas s
        JOIN ventas_menudeo m ON m.idventa = s.id
        JOIN clientes_full seller ON seller.id = s.idcliente_full
        JOIN clientes_full buyer ON buyer.id = m.idcliente_full AND buyer.id <> seller.id
        ANTI JOIN reglas_segmento r ON r.codigo = seller.codigo AND r.idsucursal = s.idsucursal
    """
    edges = sorted_tuples(run_sql(any_source, edges_sql))
    sellers = {seller for seller, _ in edges}
    expected = [
        (member, min(network), len(network), len(network & sellers), member in sellers)
        for network in components(edges)
        for member in network
    ]
    assert sorted_tuples(distributor_networks(spark, any_source)) == sorted(expected)
