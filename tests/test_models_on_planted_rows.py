"""Tests that evaluate the ML jobs on holdout rows of small tables with known ground truth.

All vendors, accounts and addresses are synthetic.
"""

import pytest

from billwarden import schemas
from billwarden.models import attribution, failure_risk, field_finder, fraud
from billwarden.models.layouts import cluster_layouts
from billwarden.models.unusual import compute_anomaly_scores
from tests.support import assert_rows_equal, at, records, rows

VENDOR_NAMES = [
    f"{prefix} {suffix}"
    for prefix in ("Ash", "Elm", "Fir")
    for suffix in ("Inks", "Oils", "Tea")
]
EARLY = at(days=0)
CUTOFF = at(days=1)
LATE = at(days=2)


def make_vendor_details(vendor):
    """Return the phone, email and bank account on file for a vendor name."""
    vendor_id = VENDOR_NAMES.index(vendor)
    return (
        f"555-010-000{vendor_id}",
        f"ap@firm{vendor_id}.example",
        f"00112233445{vendor_id}",
    )


def table(spark, name, values):
    """Build a DataFrame with the named table's schema and sequential IDs, duplicating every third row."""
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(values)]
    return spark.createDataFrame(indexed_rows + indexed_rows[::3], schemas.TABLES[name])


@pytest.fixture
def vendors(spark):
    vendor_rows = [
        (vendor_id, vendor, *reversed(make_vendor_details(vendor)))
        for vendor_id, vendor in enumerate(VENDOR_NAMES)
    ]
    return spark.createDataFrame(
        [*vendor_rows, (99, None, None, "", "n/a")], schemas.VENDORS
    )


@pytest.fixture
def labelled_fields():
    """Return labelled invoice rows: legitimate, misread, blank and fraudulent.

    The fraudulent invoices reuse one bank account under every vendor's name.
    """
    invoices = []
    for received_at in (EARLY, LATE):
        for vendor in VENDOR_NAMES:
            phone, email, account = make_vendor_details(vendor)
            invoices += [(False, received_at, vendor, phone, email, account)] * 3
            invoices.append(
                (
                    False,
                    received_at,
                    vendor,
                    phone,
                    email,
                    f"{account}{received_at.day}",
                )
            )
            invoices.append((True, received_at, vendor.upper(), phone, email, "666"))
        invoices += [
            (False, received_at, None, None, None, None),
            (False, received_at, " ", "", "@", "0"),
        ]
    return invoices


def assert_separates_classes(scores, labels):
    fraud_scores, legitimate_scores = (
        [scores[n] for n in scores if labels[n] is label] for label in (True, False)
    )
    assert (
        0 <= min(legitimate_scores)
        and max(legitimate_scores) < min(fraud_scores)
        and max(fraud_scores) <= 1
    )


def test_fraud_model_detects_reused_account(spark, vendors, labelled_fields, tmp_path):
    labels = [row[0] for row in labelled_fields]
    fields_df = table(spark, "invoice_fields", [row[1:] for row in labelled_fields])
    review_rows = [
        (n, row[0] if row[1] == EARLY else None)
        for n, row in enumerate(labelled_fields)
    ]
    reviews_df = spark.createDataFrame(review_rows, schemas.TABLES["invoice_reviews"])
    scores = rows(
        fraud.train_and_score(
            fields_df, vendors, reviews_df, CUTOFF, f"{tmp_path}/model"
        )
    )
    assert len(scores) == len(labels) // 2
    assert_separates_classes(dict(scores), labels)


def test_reused_account_has_higher_anomaly_score_than_misread_account(
    spark, labelled_fields
):
    fields_df = table(spark, "invoice_fields", [row[1:] for row in labelled_fields])
    scores = rows(compute_anomaly_scores(fields_df))
    assert len(scores) == len(labelled_fields)
    assert_separates_classes(dict(scores), [row[0] for row in labelled_fields])


def test_failure_risk_depends_on_company_and_cost(spark, tmp_path):
    train_rows = [("Sound", True, 100)] * 18 + [("Sound", False, 300)] * 2
    train_rows += [("Shaky", True, 100)] * 6 + [
        (" SHAKY", False, 100),
        ("shaky", False, 300),
    ] * 7
    train_rows += [(None, None, None), ("Sound", True, -5), ("Sound", True, 0)]
    holdout_rows = [
        ("Sound", 100),
        ("Sound", 300),
        ("Shaky", 100),
        ("Shaky", 300),
        (None, None),
    ]
    checks = [
        (company, success, None, EARLY, cost) for company, success, cost in train_rows
    ]
    checks = [
        (company, None, None, LATE, cost) for company, cost in holdout_rows
    ] + checks
    schema = schemas.HISTORY.replace("decimal(12,2)", "int")
    history_df = spark.createDataFrame(
        [(n, *check) for n, check in enumerate(checks)], schema
    )
    scores = dict(rows(failure_risk.train_and_score(history_df, CUTOFF, str(tmp_path))))
    reliable_low_cost, reliable_high_cost, risky_low_cost, risky_high_cost, unseen = (
        scores.values()
    )
    assert (
        0 < reliable_low_cost < min(reliable_high_cost, risky_low_cost)
        and 0 < unseen < 1
    )
    assert max(reliable_high_cost, risky_low_cost) < risky_high_cost < 1


def test_attribution_identifies_vendor_under_different_name(spark, vendors):
    def make_text(name, vendor):
        return "{}\nTel {}\n{}\nIBAN {}\nThank you".format(
            name, *make_vendor_details(vendor)
        )

    texts = [
        (LATE, make_text(VENDOR_NAMES[i - 1], vendor))
        for i, vendor in enumerate(VENDOR_NAMES)
    ]
    texts += [
        (LATE, "Ash Inks\nThank you"),
        (LATE, "Ash Inks"),
        (LATE, ""),
        (LATE, None),
    ]
    texts += [(EARLY, make_text(vendor, vendor)) for vendor in VENDOR_NAMES * 2] + [
        (EARLY, None)
    ]
    result_df = attribution.train_and_attribute(
        table(spark, "invoice_texts", texts), vendors, CUTOFF
    )
    expected_matches = [(i, i) for i in range(len(VENDOR_NAMES))]
    assert_rows_equal(
        result_df.drop("score"), [*expected_matches, (9, None), (10, None)]
    )


def test_extracts_fields_for_sender_missing_from_vendor_master(spark, vendors):
    layout = (
        "Page 1 / 1\n{}\r\n12 Mill Lane\nFax 555-999-9999\nTel {}\nMail <{}>,\n"
        "Retired: IBAN 999999999999\nIBAN {}"
    )
    account = "12 3456 789\N{FULLWIDTH DIGIT ZERO}"
    texts = [
        (LATE, layout.format("Yew Tar", "(555) 020 1234", "a@yew.example", account))
    ]
    texts += [(LATE, None), (LATE, " \n")]
    texts += [
        (EARLY, layout.format(vendor, *make_vendor_details(vendor)))
        for vendor in VENDOR_NAMES
    ]
    extracted_df = field_finder.train_and_extract(
        table(spark, "invoice_texts", texts), vendors, CUTOFF
    )
    assert_rows_equal(
        extracted_df.where("invoice_id < 3").select(
            "name", "phone", "email", "bank_account"
        ),
        [
            ("Yew Tar", "555-020-1234", "a@yew.example", "1234567890"),
            *[(None,) * 4] * 2,
        ],
    )


def test_extracts_accounts_of_any_length_without_truncation(spark, vendors):
    layout = "{}\n12 Mill Lane\nMillby 40000\nTel {}\n{}\nTotal 5.00\nIBAN {}"
    accounts = ["00999", "1234567890" * 4, "to follow"]
    texts = [
        (LATE, layout.format("Yew Tar", "555-020-1234", "a@b.example", a))
        for a in accounts
    ]
    texts += [
        (EARLY, layout.format(vendor, *make_vendor_details(vendor)))
        for vendor in VENDOR_NAMES
    ]
    extracted_df = field_finder.train_and_extract(
        table(spark, "invoice_texts", texts), vendors, CUTOFF
    )
    accounts_df = extracted_df.where("invoice_id < 3").select(
        "invoice_id", "bank_account"
    )
    assert_rows_equal(accounts_df, enumerate([*accounts[:2], None]))


def test_candidate_context_uses_words_since_previous_value(spark):
    line = "Fax 555-999-9999 Tel 555-010-0001 " * 10_000
    candidates_df = field_finder.find_candidates(
        spark.createDataFrame([(line,)], "text string")
    )
    phone_counts_df = (
        candidates_df.where("field = 'phone'").groupBy("context", "value").count()
    )
    assert_rows_equal(
        phone_counts_df,
        [("fax|9-9-9", "555-999-9999", 10_000), ("tel|9-9-9", "555-010-0001", 10_000)],
    )


def test_clustering_separates_layouts_and_flags_layout_change(spark):
    layouts = [
        "{}\nInvoice no. {}\nGoods as ordered\nTotal due 5.00\nKindly settle",
        "{}\nBILL #{}\nSOLD TO YOU\nTOTAL 7.50\nNET 30",
    ]
    assignments = [(VENDOR_NAMES[0], 1)] + [
        (vendor, VENDOR_NAMES.index(vendor) % 2) for vendor in VENDOR_NAMES * 3
    ]
    texts = [
        (EARLY, layouts[layout_index].format(vendor, n))
        for n, (vendor, layout_index) in enumerate(assignments)
    ]
    invoices_df = table(
        spark, "invoice_texts", [*texts, (EARLY, None), (EARLY, "Scribble")]
    )
    result = records(cluster_layouts(invoices_df).orderBy("invoice_id"))
    assert [row["layout_id"] for row in result] == [
        layout_index + 1 for _, layout_index in assignments
    ] + [None, None]
    assert [row["invoice_id"] for row in result if row["layout_changed"]] == [0]


@pytest.mark.parametrize("templates", [40, 300])
def test_clustering_finds_all_layouts_including_rare_one(spark, templates):
    def encode_as_letters(number):
        return "".join("abcdefghij"[int(digit)] for digit in str(number))

    def make_text(sender, template):
        sender_lines = [
            f"{word} {encode_as_letters(sender)}" for word in ("Firm", "Street", "Town")
        ]
        template_lines = [
            f"{word} {encode_as_letters(template)} 1"
            for word in ("Bill", "Day", "Sum", "Thanks")
        ]
        return "\n".join(
            [*sender_lines, *template_lines, "Subtotal 1.00", "Tax 1% 1.00", "IBAN 1"]
        )

    assignments = [
        (sender, sender % templates)
        for sender in range(3 * templates)
        for _ in range(3)
    ]
    assignments += [(0, 0)] * len(assignments) + [(9001, 9000), (9002, 9000)]
    forged, switched = (1, 7777), (2, 5)
    texts = [
        (EARLY, make_text(*assignment))
        for assignment in [forged, switched, *assignments]
    ]
    result = records(
        cluster_layouts(table(spark, "invoice_texts", texts)).orderBy("invoice_id")
    )
    labelled_results = zip([switched, *assignments], result[1:], strict=True)
    pairs = {(template, row["layout_id"]) for (_, template), row in labelled_results}
    assert (
        len(pairs)
        == len({layout_id for _, layout_id in pairs} - {None})
        == templates + 1
    )
    assert [row["invoice_id"] for row in result if row["layout_changed"]] == [0, 1]


def test_unrelated_lines_with_similar_frequency_do_not_split_layout(spark):
    # Each line item has more senders than "Thanks" and fewer than "Bill" and "Sum".
    line_items = ["Bolts", "Nails", "Nuts", "Screws"]
    invoice_lines = [
        (n, ["Bill", "Sum"] + ["Thanks"] * (n < 16) + line_items * (n < 18))
        for n in range(20)
    ]
    invoice_lines += [(n, [line]) for n in range(18) for line in line_items]
    texts = [
        (EARLY, "\n".join([f"Firm {chr(ord('a') + n)}", *lines]))
        for n, lines in invoice_lines
    ]
    result = records(
        cluster_layouts(table(spark, "invoice_texts", texts)).orderBy("invoice_id")
    )
    assert {row["typical_lines"] for row in result[:20]} == {"Bill | Sum | Thanks"}
