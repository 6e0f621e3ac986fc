"""End-to-end tests for the CLI commands."""

import pytest
from billwarden.cli import main
from billwarden.plans.alerting import MessageDispatcher
from billwarden.sources.database import get_scratch_database
from tests import office
from tests.support import at


@pytest.fixture
def job_arguments(spark, tmp_path):
    office.vendors(spark).write.parquet(f"{tmp_path}/vendors")
    return [
        *(office.populate_inbox(tmp_path / "in"), f"{tmp_path}/out", "--record-mail"),
        *("--vendors", f"{tmp_path}/vendors"),
        *("--sender", "a@x.example", "--recipient", "b@x.example"),
    ]


@pytest.mark.parametrize(
    "command",
    [
        "validate --ocr-command cat --checked-at 2023-06-01",
        "validate-texts --checked-at 2023-06-01",
        "stages --plain-text --checked-at 2023-06-01",
        "catch-up --plain-text",
    ],
)
def test_each_job_alerts_once_when_run_twice(spark, tmp_path, job_arguments, command):
    for _ in range(2):
        main(command.split() + job_arguments)
    [message] = MessageDispatcher(spark, f"{tmp_path}/out").recorded().collect()
    assert message.recipient == "b@x.example" and message.body.startswith(
        "Validation for Acme failed"
    )


def test_only_option_runs_selected_stages(tmp_path, job_arguments):
    command = ["stages", *job_arguments, "--plain-text", "--checked-at", "2023-06-01"]
    main([*command, "--only", "extract", "recognize"])
    output_dirs = {path.name for path in (tmp_path / "out").iterdir()}
    assert output_dirs == {"progress", "texts", "fields"}


def test_recognize_command_processes_scan_archive(spark, tmp_path, capsys):
    main(
        [
            "recognize",
            office.populate_inbox(tmp_path / "in"),
            f"{tmp_path}/out",
            "--plain-text",
        ]
    )
    assert "|succeeded|    7|" in capsys.readouterr().out


def test_sample_history_writes_to_jdbc_url_from_environment(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "companies.csv").write_text("company,failure_rate\nO'Neil,1.0\n")
    command = [
        "sample-history",
        f"{tmp_path}/companies.csv",
        "--history-table",
        "History",
    ]
    monkeypatch.delenv("BILLWARDEN_JDBC_URL", raising=False)
    with pytest.raises(SystemExit, match="BILLWARDEN_JDBC_URL"):
        main(command)
    jdbc_url = get_scratch_database(spark).url
    monkeypatch.setenv("BILLWARDEN_JDBC_URL", jdbc_url)
    main(command)
    counts_df = (
        spark.read.jdbc(jdbc_url, "History")
        .groupBy("Company", "ValidationSuccess")
        .count()
    )
    assert counts_df.collect() == [("O'Neil", 0, 100)]


def test_validate_fields_and_alert_commands_accept_flat_files(
    spark, tmp_path, job_arguments, capsys
):
    (tmp_path / "fields.csv").write_text("name,phonenumber,email,bankAccount\nAcme,,,9")
    (tmp_path / "verdict.txt").write_text("Acme,2")
    main(
        [
            "validate-fields",
            f"{tmp_path}/fields.csv",
            f"{tmp_path}/out",
            *job_arguments[3:5],
        ]
    )
    assert "|          2|    1|" in capsys.readouterr().out
    mail_args = ["--record-mail", *job_arguments[5:], "--checked-at", "2023-06-01"]
    main(["alert", f"{tmp_path}/verdict.txt", f"{tmp_path}/out", *mail_args])
    assert MessageDispatcher(spark, f"{tmp_path}/out").recorded().count() == 1
