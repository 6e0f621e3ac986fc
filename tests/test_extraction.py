"""Tests for extracting fields from invoice text. All texts and accounts are synthetic."""

import time
from datetime import date
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from billwarden.functions import fields
from billwarden.functions.text import WHITESPACE, name_key, words
from billwarden.operators.billing import billing_details, find_unbalanced_totals
from billwarden.operators.due_dates import compute_due_dates
from billwarden.operators.extraction import extract_fields
from tests import plain
from tests.support import assert_rows_equal, at

# Each case is the input text followed by the expected name, phone, email and bank account.
CASES = [
    (
        "A\n555-010-0001\na@b.example\nIBAN 00123\n",
        "A",
        "555-010-0001",
        "a@b.example",
        "00123",
    ),
    ("", None, None, None, None),
    (None, None, None, None, None),
    ("\r\n\n Acme \r\nx", " Acme ", None, None, None),
    ("  \nAcme", "  ", None, None, None),
    ("\rA\nB", "B", None, None, None),
    ("A\n91555-010-00019", "A", "555-010-0001", None, None),
    ("A\n(555) 010-0001 555.010.0001", "A", None, None, None),
    ("A\nEmail:<a@b.example>, c@d.example", "A", None, "Email:<a@b.example>,", None),
    ("A\n3 @ 5 @x 2@9.99 a@b.example", "A", None, "2@9.99", None),
    ("A\nIBAN DE00123", "A", None, None, None),
    ("A\nIBAN 1234 5678", "A", None, None, "1234"),
    ("A\niban 1\nIBAN: 2\nIBAN  3\nIBAN\n4", "A", None, None, None),
    (
        "A\nIBAN \N{ARABIC-INDIC DIGIT TWO}",
        "A",
        None,
        None,
        "\N{ARABIC-INDIC DIGIT TWO}",
    ),
    ("A\nto\x1fa@b.example\x1cx", "A", None, "a@b.example", None),
    ("A\n555-010-0002 555-010-0001\nIBAN 2 IBAN 1", "A", "555-010-0002", None, "2"),
]

TEXT_FRAGMENTS = [
    *WHITESPACE,
    *[
        "\n",
        "\r",
        "@",
        "@",
        "a",
        "B",
        "-",
        "7",
        "555-",
        "0001",
        "IBAN ",
        "\x00",
        "\N{RECEIPT}",
    ],
    *["\N{FULLWIDTH DIGIT TWO}", "\N{SUPERSCRIPT TWO}", "\N{BYTE ORDER MARK}"],
    *["\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "\N{GREEK CAPITAL LETTER SIGMA}"],
]


def text_batch_strategy():
    return st.randoms(use_true_random=True).map(
        lambda rng: [
            "".join(rng.choices(TEXT_FRAGMENTS, k=size % 60)) for size in range(600)
        ]
    )


def create_texts_df(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "invoice_id bigint, text string"
    )


def test_extracts_expected_fields_for_known_cases(spark):
    texts_df = create_texts_df(spark, [case[0] for case in CASES])
    expected = [(invoice_id, *case[1:]) for invoice_id, case in enumerate(CASES)]
    assert_rows_equal(extract_fields(texts_df), expected)
    extractors = (fields.vendor_name, fields.phone, fields.email, fields.bank_account)
    assert_rows_equal(
        texts_df.select("invoice_id", *(extractor("text") for extractor in extractors)),
        expected,
    )


@given(text_batch_strategy())
def test_extracted_fields_match_python_regexes(spark, texts):
    expected = [
        (invoice_id, *plain.fields_of(text).values())
        for invoice_id, text in enumerate(texts)
    ]
    assert_rows_equal(extract_fields(create_texts_df(spark, texts)), expected)


@given(text_batch_strategy())
def test_name_key_and_words_match_python_string_methods(spark, texts):
    result_df = create_texts_df(spark, texts).select(
        "invoice_id", name_key("text"), words("text")
    )
    assert_rows_equal(
        result_df,
        [(n, t.strip().lower(), t.lower().split()) for n, t in enumerate(texts)],
    )


def test_extracts_fields_after_very_long_tokens_within_time_limit(spark):
    tokens = [
        "x" * 300_000,
        "1" * 300_000,
        "y" * 300_000 + "@",
        "\nTotal" + " 1," * 100_000,
    ]
    filler = " ".join(tokens)
    texts_df = create_texts_df(
        spark, [f"A\n{filler}\na@b 555-010-0001 IBAN 7\nTotal 1.00"]
    )
    start_time = time.monotonic()
    result_df = billing_details(texts_df, fields.FIELD_PATTERNS)
    assert_rows_equal(
        result_df, [(0, None, Decimal("1.00"), "A", "555-010-0001", "a@b", "7")]
    )
    assert time.monotonic() - start_time < 30


def test_billing_details_extracts_first_invoice_number_last_total_and_extra_patterns(
    spark,
):
    texts = [
        "Invoice no.\rINVOICE #  a-1 x\nInvoice no. 2\n"
        "Total 1.00\rTOTAL: $-1,200.50\nSubtotal 3.00",
        "PO 77\nTotal 5.00\nTotal 10,000,000,000.00",
    ]
    result_df = billing_details(create_texts_df(spark, texts), {"order": r"PO (\d+)"})
    assert_rows_equal(
        result_df, [(0, "A-1", Decimal("-1200.50"), None), (1, None, None, "77")]
    )


def test_flags_totals_that_differ_from_line_items_plus_tax(spark):
    body = "2 x bolts 1.50 3.00\nnuts (9 at 200.00) 1,800.00\nSubtotal 1,803.00\nTax 10% 180.30"
    texts = [
        f"{body}\nTotal {total}" for total in ("1,983.30", "-1,983.30", "2,983.30")
    ]
    amounts = [Decimal(amount) for amount in ("2983.30", "1983.30", "1000.00")]
    unbalanced_df = find_unbalanced_totals(create_texts_df(spark, texts)).drop("lines")
    assert_rows_equal(unbalanced_df, [(2, *amounts, "overcharged")])


def test_infers_day_month_order_from_invoices_with_same_wording(spark):
    ambiguous = ["Issued 05/06/2023\nnet 30", "Dated 05/06/2023\nwithin 10 days"]
    unambiguous = ["Issued 05/31/2023", "Dated 31/05/2023", "Dated 31/02/2023"]
    texts_df = create_texts_df(spark, ambiguous + unambiguous).withColumn(
        "received_at", lit(at())
    )
    assert_rows_equal(
        compute_due_dates(texts_df),
        [
            (0, date(2023, 5, 6), 30, date(2023, 6, 5), 4),
            (1, date(2023, 6, 5), 10, date(2023, 6, 15), 14),
            (2, date(2023, 5, 31), None, None, None),
            (3, date(2023, 5, 31), None, None, None),
            (4, None, None, None, None),
        ],
    )


def test_validates_iban_checksum(spark):
    # The example account from the IBAN standard, and a copy with one digit changed.
    texts_df = create_texts_df(
        spark, ["IBAN: GB82 WEST 1234 5698 7654 32", "IBAN GB82WEST12345698765433"]
    )
    iban = fields.extract_standard_iban("text")
    expected = [("GB82WEST12345698765432", True), ("GB82WEST12345698765433", False)]
    assert_rows_equal(
        texts_df.select(iban, fields.is_iban_checksum_valid(iban)), expected
    )
