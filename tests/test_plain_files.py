"""Tests for jobs that read flat files without record IDs, using synthetic data."""

import pytest

from billwarden.plans.plain_files import FieldFileValidator
from tests import office
from tests.support import assert_rows_equal, at

HEADER = "name,phonenumber,email,bankAccount"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def test_results_include_source_file_and_record_number(spark, tmp_path, inbox):
    valid_line = '"Foo, ""Inc""",555-010-0007,f@f.example,007'
    (inbox / "a b+%.csv").write_text(
        f'{HEADER}\n{valid_line}\n,,,\n{valid_line}\n"x\ny\\",nan,"", None'
    )
    (inbox / "one.csv").write_text(f"{HEADER}\r\nBare,,,\r\n")
    validator = FieldFileValidator(spark, f"{tmp_path}/out")
    vendor = office.VENDORS[-1]
    valid_record = (vendor[1], vendor[4], vendor[3], vendor[2], 1)
    single_file_row = ("one.csv", 1, "Bare", None, None, None, 1)
    records = [
        valid_record,
        (None, None, None, None, 0),
        valid_record,
        ("x\ny\\", "nan", None, " None", -1),
    ]
    expected = [
        ("a b+%.csv", record_number, *record)
        for record_number, record in enumerate(records, 1)
    ]
    assert_rows_equal(
        validator.validate(str(inbox), office.vendors(spark)),
        [*expected, single_file_row],
    )
    assert_rows_equal(
        validator.rejects.read().select("file_name", "record_number"),
        [("a b+%.csv", 2)],
    )
    assert_rows_equal(
        validator.validate(f"{inbox}/one.csv", office.vendors(spark)), [single_file_row]
    )


def test_missing_column_raises_before_writing_output(spark, tmp_path, inbox):
    (inbox / "a.csv").write_text("name,email,bankAccount\nAcme,a@b,1")
    with pytest.raises(ValueError, match="phonenumber"):
        FieldFileValidator(spark, f"{tmp_path}/out").validate(
            str(inbox), office.vendors(spark)
        )
    assert not (tmp_path / "out").exists()
