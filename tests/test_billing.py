"""Tests for payment terms, issue dates, totals and payment runs. All invoices are synthetic."""

from datetime import date
from decimal import Decimal

from billwarden import schemas
from billwarden.operators.billing import find_unbalanced_totals
from billwarden.operators.due_dates import compute_due_dates
from billwarden.plans.payments import PaymentRun
from tests import office
from tests.support import assert_rows_equal, at

LINE_ITEM_TEXT = "Acme\n2 x bolts 5.00 10.00"


def texts(spark, invoice_texts):
    invoice_rows = [
        (invoice_id, at(), text) for invoice_id, text in enumerate(invoice_texts)
    ]
    return spark.createDataFrame(invoice_rows * 2, schemas.TABLES["invoice_texts"])


def test_line_items_and_amounts_are_not_parsed_as_payment_terms(spark):
    expected_days = {
        "steel cabinet 2 @ 17.30 = 34.60\nnet 60": 60,
        "Net 250.00\nnet 30": 30,
        "Net 250.00 EUR\nnet 30": 30,
        "crane hire 3 days 90.00\nnet 30": 30,
        "fishing net 4 x 2.00 8.00\nOurs until paid, 45 days": 45,
        "Shipped in 3 days\nPay within 14 days": 14,
        "Stored for 2.5 days": None,
    }
    result_df = compute_due_dates(texts(spark, expected_days)).select(
        "invoice_id", "payment_days"
    )
    assert_rows_equal(result_df, enumerate(expected_days.values()))


def test_date_format_is_inferred_from_value_then_vendor_then_label(spark):
    expected_dates = {
        "Ash\nDate: 05/25/2023": date(2023, 5, 25),
        "Ash\nDate: 06.25.2023": date(2023, 6, 25),
        "Ash\nDate: 07.25.2023": date(2023, 7, 25),
        "Elm\nDate: 25.05.2023": date(2023, 5, 25),
        "Elm\nDate: 04.09.2023": date(2023, 9, 4),
        "Fir\nDate: 04.09.2023": date(2023, 4, 9),
        "Fir\nDate: 04-09-2023": date(2023, 4, 9),
    }
    result_df = compute_due_dates(texts(spark, expected_dates)).select(
        "invoice_id", "issued_on"
    )
    assert_rows_equal(result_df, enumerate(expected_dates.values()))


def test_distinguishes_total_mismatches_from_taxes_and_unreadable_lines(spark):
    footers = ["VAT 20% 2.00\nTotal 12.00", "Sales tax 1.00\nTotal 11.00"]
    footers += [
        "Tax 10%x1.00\nTotal 11.00",
        "Subtotal 10.00\nDATED 01.05.2023\nTotal 15.00",
    ]
    footers += ["Total 9.00", "MwSt 1.90\nTotal 11.90"]
    invoices_df = texts(spark, [f"{LINE_ITEM_TEXT}\n{footer}" for footer in footers])
    assert_rows_equal(
        find_unbalanced_totals(invoices_df).select("invoice_id", "excess", "cause"),
        [
            (2, 1, "unreadable_line"),
            (3, 5, "overcharged"),
            (4, -1, "undercharged"),
            (5, Decimal("1.90"), "unreadable_line"),
        ],
    )
    assert_rows_equal(
        find_unbalanced_totals(invoices_df.where("invoice_id = 5"), ["MwSt"]), []
    )


def test_payment_run_pays_each_vendor_once_and_holds_ineligible_invoices(
    spark, tmp_path
):
    acme_header = "Acme\nap@acme.example 555-010-0001\nIBAN 00123\n"
    foo_header = 'Foo, "Inc"\nf@f.example 555-010-0007\nIBAN 007\n'
    expected_decisions = {
        f"{acme_header}Invoice #1\nTotal 100.00": "released",
        f"{acme_header}Invoice #2\nTotal -30.00": "released",
        f"{foo_header}Total -5.00": "released",
        f"{acme_header}Invoice #1\nTotal 101.00": "duplicate",
        acme_header: "no_total",
        f"{acme_header}2 x bolts 5.00 10.00\nTotal 90.00": "unbalanced",
        "Acme\nIBAN 9\nTotal 1.00": "failed_validation",
        "Bare\nTotal 1.00": "no_account",
        "Newcomer\nIBAN 5\nTotal 1.00": "unknown_vendor",
        "": "rejected",
    }
    payment_run = PaymentRun(spark, str(tmp_path))
    invoices_df = texts(spark, expected_decisions)
    for input_df in (invoices_df, invoices_df.limit(1)):
        result_df = payment_run.prepare(input_df, office.vendors(spark))
        assert_rows_equal(
            result_df.select("invoice_id", "decision"),
            enumerate(expected_decisions.values()),
        )
        assert_rows_equal(
            result_df.dropna().select("invoice_id", "transfer_amount"),
            [(0, 70), (1, 70)],
        )
        assert_rows_equal(payment_run.transfers.read(), [(1, "00123", 70)])
        assert_rows_equal(
            payment_run.holds.read().select("invoice_id"), zip(range(3, 10))
        )
