"""Jobs that detect fraud patterns across invoices."""

from pyspark.sql import DataFrame, SparkSession

from billwarden.operators import fraud
from billwarden.sources.tables import TableReader


def lookalike_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose email domain is a lookalike of their vendor's domain.

    One row per invoice with an edit ``distance`` of 1 or 2 between the two domains, regardless of
    result code. Such small differences are easy to overlook in an alert.
    """
    tables = TableReader(spark, data_dir)
    return fraud.find_lookalike_domains(tables.fields(), tables.vendors())


def shared_bank_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bank accounts that appear on invoices from multiple vendors.

    One row per account. A collection agency's account has no ``mismatched_invoices``, since all its
    vendors have it on file, whereas a fraudulent account has mostly mismatches.
    """
    tables = TableReader(spark, data_dir)
    return fraud.find_shared_accounts(tables.fields(), tables.vendors())


def find_payment_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that name different vendors but share details absent from the vendor master.

    One row per invoice in a ring. Rings are connected components, so transitively linked invoices
    can be handled as one case. ``ring_id`` is the lowest invoice id in the ring.
    """
    tables = TableReader(spark, data_dir)
    return fraud.payment_rings(tables.fields(), tables.vendors())


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance to confirmed fraud for each connected invoice.

    Two invoices are linked if they share a detail absent from the vendor master. One row per
    reachable invoice, with the nearest confirmed case as ``source_id``. Confirmed cases have 0
    ``hops``.
    """
    tables = TableReader(spark, data_dir)
    reviews = tables.read("invoice_reviews")
    return fraud.compute_distance_from_fraud(tables.fields(), tables.vendors(), reviews)


def fraud_by_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize confirmed fraud by result code, including passing codes.

    One row per code. ``fraud_rate`` is the share of fraud among decided reviews. Reviews are biased
    towards suspicious invoices, so it overstates the rate across all invoices.
    """
    tables = TableReader(spark, data_dir)
    reviews = tables.read("invoice_reviews")
    return fraud.summarize_fraud_by_code(tables.fields(), tables.vendors(), reviews)
