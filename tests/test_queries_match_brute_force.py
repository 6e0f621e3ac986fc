"""Check queries that are hard to express in SQL against brute-force Python implementations."""

import re
from collections import Counter

import pytest

from billwarden.queries import fraud, texts, texts_sql, unknown_senders, vendors
from billwarden.scaling.graphs import EDGES_PER_TASK_SETTING
from billwarden.session import temporary_settings
from tests import plain
from tests.support import assert_rows_equal, rows, run_sql, read_table_rows


def build_unregistered_detail_graph(data_dir, invoices):
    registered_details = set().union(
        *map(plain.usable_details, read_table_rows(data_dir, "vendor_master"))
    )
    return plain.build_adjacency(
        (invoice_id, detail)
        for invoice_id, invoice in invoices.items()
        for detail in plain.usable_details(invoice) - registered_details
    )


def find_connected_components(graph, nodes):
    components = plain.components(graph, nodes)
    return [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]


def test_near_miss_vendor_names(spark, data_dir):
    unknown_name_counts = Counter(
        row["key"] for row in plain.invoices(data_dir).values() if row["code"] == -1
    )
    vendor_rows = [
        row
        for row in read_table_rows(data_dir, "vendor_master")
        if row["name"] is not None
    ]
    expected = []
    for key, count in unknown_name_counts.items():
        distance, vendor_id, name = min(
            (
                plain.edit_distance(key, row["name"].lower()),
                row["vendor_id"],
                row["name"],
            )
            for row in vendor_rows
        )
        if len(key) >= 6 and distance <= 2:
            expected.append((key, vendor_id, name, distance, count))
    assert expected
    assert_rows_equal(unknown_senders.near_miss_vendor_names(spark, data_dir), expected)


def test_lookalike_email_domains(spark, data_dir):
    def extract_domain(row):
        _, at_sign, domain = plain.normalize_detail(row, "email").rpartition("@")
        return at_sign and re.sub("[^a-z0-9]+$", "", domain)

    expected = []
    for invoice_id, invoice in plain.invoices(data_dir).items():
        if (vendor := invoice["vendor"]) and all(
            domains := (extract_domain(invoice), extract_domain(vendor))
        ):
            if (distance := plain.edit_distance(*domains)) in (1, 2):
                expected.append((invoice_id, vendor["vendor_id"], *domains, distance))
    assert expected
    assert_rows_equal(fraud.lookalike_email_domains(spark, data_dir), expected)


def test_cluster_duplicate_vendors(spark, data_dir):
    vendors_by_id = {
        row["vendor_id"]: row for row in read_table_rows(data_dir, "vendor_master")
    }
    graph = plain.build_adjacency(
        (vendor_id, match_key)
        for vendor_id, row in vendors_by_id.items()
        for match_key in (
            plain.usable_details(row) | {(row["name"] or "").strip().lower()}
        )
        - {""}
    )
    expected = find_connected_components(graph, vendors_by_id)
    assert_rows_equal(vendors.cluster_duplicate_vendors(spark, data_dir), expected)


def test_find_payment_rings(spark, data_dir):
    invoices = plain.invoices(data_dir)
    expected = []
    for component in plain.components(
        build_unregistered_detail_graph(data_dir, invoices), invoices
    ):
        vendor_ids = {
            invoices[n]["vendor"]["vendor_id"]
            for n in component
            if invoices[n]["vendor"]
        }
        if len(vendor_ids) > 1:
            expected += [
                (invoice_id, min(component), len(component), len(vendor_ids))
                for invoice_id in component
            ]
    assert expected
    assert_rows_equal(fraud.find_payment_rings(spark, data_dir), expected)


def test_fraud_link_distance(spark, data_dir):
    invoices = plain.invoices(data_dir)
    reviews = read_table_rows(data_dir, "invoice_reviews")
    fraud_ids = {row["invoice_id"] for row in reviews if row["is_fraud"]}
    nearest_fraud = plain.nearest(
        build_unregistered_detail_graph(data_dir, invoices), fraud_ids & invoices.keys()
    )
    assert max(hops for hops, _ in nearest_fraud.values()) > 1
    expected = [(invoice_id, *label) for invoice_id, label in nearest_fraud.items()]
    assert_rows_equal(fraud.fraud_link_distance(spark, data_dir), expected)


def test_group_near_duplicates(spark, data_dir):
    pairs = rows(run_sql(data_dir, texts_sql.NEAR_DUPLICATE_PAIRS_SQL))
    graph = plain.build_adjacency(
        (invoice_id, pair) for pair in pairs for invoice_id in pair[:2]
    )
    expected = find_connected_components(graph, graph)
    assert expected
    assert_rows_equal(texts.group_near_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize(
    "compare",
    [
        test_cluster_duplicate_vendors,
        test_find_payment_rings,
        test_fraud_link_distance,
        test_group_near_duplicates,
    ],
)
def test_graph_queries_match_brute_force_when_edges_span_many_tasks(
    spark, awkward_dir, compare
):
    with temporary_settings(spark, {EDGES_PER_TASK_SETTING: "6"}):
        compare(spark, awkward_dir)
