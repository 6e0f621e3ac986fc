"""Test invoice validation result codes and UTC time helpers. All invoices are synthetic."""

from datetime import UTC, datetime

import pytest

from billwarden.functions.times import (
    format_timestamp,
    to_utc_date,
    truncate_to_utc_hour,
)
from billwarden.operators.validation import validate
from billwarden.session import temporary_settings
from tests import office
from tests.support import assert_rows_equal, at, rows

# Each case is (name, bank account, email, phone, expected result code).
CASES = [
    ("\tacme ", "00123", "ap@ACME.example", "555-010-0001", 1),
    ("Nobody", "1", None, None, -1),
    ("Acme", "5", "x@x.example", "555-999-0000", 2),
    ("Acme", "00123", "x@x.example", "555-999-0000", 3),
    ("Acme", "00123", "ap@acme.example", None, 4),
    ("Acme", "123", "ap@acme.example", "555-010-0001", 2),
    ("Acme", "999", "ap@acme.example", "555-010-0001", 2),
    ("Padded ", "1", "p@p.example", "555-010-0003", -1),
    ("Bare", None, None, None, 1),
    ("Blank", None, None, None, 2),
    ("Worded", None, None, None, 1),
    ('Foo, "Inc"', "007", "f@f.example", "555-010-0007", 1),
    ("  ", None, None, None, -1),
    (None, None, None, None, 0),
]


@pytest.fixture
def fields(spark):
    schema = (
        "invoice_id int, name string, bank_account string, email string, phone string"
    )
    return spark.createDataFrame(
        [(invoice_id, *case[:4]) for invoice_id, case in enumerate(CASES)], schema
    )


def test_returns_expected_result_codes(spark, fields):
    result_df = validate(fields, office.vendors(spark)).select(
        "invoice_id", "name", "result_code"
    )
    assert_rows_equal(
        result_df,
        [(invoice_id, case[0], case[4]) for invoice_id, case in enumerate(CASES)],
    )


def test_accepts_vendors_with_database_column_names_and_no_ids(spark, fields):
    vendors_df = office.vendors(spark).drop("vendor_id")
    vendors_df = vendors_df.toDF("Name", "BankAccount", "Email", "PhoneNumber")
    codes = rows(validate(fields, vendors_df).select("invoice_id", "result_code"))
    assert len(codes) == len(CASES) and codes[8:] == [
        (n, CASES[n][4]) for n in range(8, 14)
    ]
    assert_rows_equal(
        validate(fields, vendors_df.repartition(3)).select("invoice_id", "result_code"),
        codes,
    )


def test_error_lists_missing_vendor_columns(spark, fields):
    with pytest.raises(ValueError, match=r"email \(Email\), phone \(PhoneNumber\)"):
        validate(fields, office.vendors(spark).drop("email", "phone"))


def test_rejects_floating_point_bank_accounts(spark, fields):
    vendors_df = office.vendors(spark)
    with pytest.raises(ValueError, match="bank_account"):
        validate(
            fields, vendors_df.withColumn("bank_account", vendors_df.vendor_id / 2)
        )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_helpers_use_utc_regardless_of_session_time_zone(spark, zone):
    timestamp_strings = [
        "2023-03-12 02:30:00",
        "2023-06-01 23:59:07.250000",
        "1969-12-31 23:59:59.000001",
    ]
    timestamps = [
        datetime.fromisoformat(text).replace(tzinfo=UTC) for text in timestamp_strings
    ]
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamps_df = spark.createDataFrame(
            [(timestamp,) for timestamp in timestamps], "time timestamp"
        )
        assert_rows_equal(
            timestamps_df.select(
                format_timestamp("time"),
                to_utc_date("time"),
                truncate_to_utc_hour("time"),
            ),
            [
                (
                    text,
                    timestamp.date(),
                    timestamp.replace(minute=0, second=0, microsecond=0),
                )
                for text, timestamp in zip(timestamp_strings, timestamps, strict=True)
            ],
        )
