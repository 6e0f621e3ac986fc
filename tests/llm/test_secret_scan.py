"""Secret scanning and redaction tests. All credentials in this file are fake."""

import random
from dataclasses import replace

import pytest

from billwarden.llm.secret_scan import BASE_RULES, FORMAT_RULES, BlobLedger, SecretRule
from tests.llm import plain
from tests.llm.corpus import (
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, records, rows

FILE_VERSION_SCHEMA = "path string, revision int, text string"
HEX = "0123456789abcdef"
ACCESS = "AKIA" + "MADEUP00" * 2


def spans(row: dict) -> list[tuple]:
    return [tuple(span.values()) for span in row["spans"]]


def test_base_rules_match_reference_scan_on_edge_cases(spark, as_if_large, tmp_path):
    parts = [
        "PassWord",
        "token",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "A1B2C3D",
    ]
    parts += ["abcdef12", "x", "token=", HEX, ACCESS]
    docs = [
        (i, "".join(random.Random(i).choices(parts, k=40))) for i in range(100, 400)
    ]
    docs += [
        *make_edge_case_texts(0),
        (50, f"{generate_text(1, 60_000)} {HEX}"),
        *((i, HEX) for i in range(500, 700)),
    ]
    ledger = BlobLedger(spark, str(tmp_path), BASE_RULES)
    findings = records(ledger.scan(with_conflicting_columns(table(spark, docs))))
    assert rows((row["doc_id"], row["text"]) for row in findings) == rows(docs)
    assert all(
        spans(row) == plain.find_baseline_secrets(row["text"]) for row in findings
    )
    assert ledger.entries().count() == len({text or "" for _, text in docs})


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    ledger = BlobLedger(spark, str(tmp_path), BASE_RULES, locators=["path", "revision"])
    history = [("a", 1, f"k {HEX}"), ("a", 2, "clean"), ("b", 1, f"k {HEX}")]
    extended_df = table(
        spark, [*history, ("c", 1, f"k {HEX}"), ("b", 2, ACCESS)], FILE_VERSION_SCHEMA
    )
    assert ledger.update(table(spark, history, FILE_VERSION_SCHEMA)) == 2
    assert ledger.update(extended_df) == 1
    assert ledger.update(extended_df) == 0

    updated_rule = SecretRule("hex", "[0-9]{10,}")
    updated_ledger = replace(ledger, rules=[*BASE_RULES[:2], updated_rule])
    findings = {
        (row["path"], row["revision"]): spans(row)
        for row in records(updated_ledger.scan(extended_df))
    }
    assert findings == {
        **dict.fromkeys([("a", 1), ("b", 1), ("c", 1)], [("hex", 2, 12)]),
        ("a", 2): [],
        ("b", 2): [("access", 0, 20)],
    }
    scanned_versions = [row["rules"] for row in records(ledger.entries())]
    assert (
        len(scanned_versions) == 6
        and scanned_versions.count([updated_rule.version]) == 3
    )


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        (
            "private_key",
            f"-----BEGIN PRIVATE KEY-----\n{'Q' * 64}\nQQ\n-----END PRIVATE KEY-----",
        ),
        ("forge_token", "ghp_" + "x" * 36),
        ("chat_token", "xoxb-" + "0-madeup" * 2),
        ("web_token", "eyJmadeupxx.eyJmadeupxx.madeupxx"),
        ("bearer", "Bearer " + "madeup" * 4),
        ("url_login", "://nobody:madeup@"),
    ],
)
def test_format_rules_match_entire_secret(kind, secret):
    text = f"é {secret} and more"
    matches = [
        (rule.kind, text[start:end])
        for rule in FORMAT_RULES
        for start, end in rule.spans(text)
    ]
    assert matches == [(kind, secret)]


def test_redaction_masks_overlapping_secrets_once(spark, tmp_path):
    docs = [
        (1, f"😀 token={HEX}; {HEX}{ACCESS}"),
        (2, HEX),
        (3, "clean"),
        (4, None),
        (5, ""),
    ]
    redacted_df = BlobLedger(spark, str(tmp_path)).redact(table(spark, docs), "#")
    assert_rows_equal(redacted_df, [(1, "😀 #; ##"), (2, "#"), *docs[2:]])


def test_empty_table_has_no_findings(spark, tmp_path):
    assert rows(BlobLedger(spark, str(tmp_path)).scan(table(spark, []))) == []
