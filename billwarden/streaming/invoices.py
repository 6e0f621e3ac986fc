"""Streaming jobs over extracted invoice fields, deduplicated by invoice id in the state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from billwarden.functions.text import name_key, strip
from billwarden.functions.times import truncate_to_utc_hour
from billwarden.functions.verdicts import COUNT_COLUMNS, build_code_count_aggregates
from billwarden.operators.validation import validate
from billwarden.scaling.joins import lookup_join
from billwarden.sources.stores import UpsertTable
from billwarden.sources.vendor_columns import conform_vendors
from billwarden.streaming.job import StreamJob, cached

_COUNT_FIELDS = ("invoices", *COUNT_COLUMNS.values())


class HourlyVerdictCounts(StreamJob):
    """Counts verdicts per hour of receipt. Late-arriving invoices update their event-time hour."""

    def __init__(self, spark: SparkSession, output: str, vendors: DataFrame) -> None:
        super().__init__(spark, output)
        self.vendors = conform_vendors(vendors)
        schema = ", ".join(
            ["hour_start timestamp", *(f"{name} bigint" for name in _COUNT_FIELDS)]
        )
        # The table is small (one row per hour), so it is rewritten in full on every batch.
        self.counts = UpsertTable(
            spark, f"{output}/counts", schema, _sum_hourly_counts, fold_every=1
        )

    def transform(self, fields: DataFrame) -> DataFrame:
        return fields.dropDuplicates(["invoice_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as fields:
            counts = (
                validate(fields, self.vendors)
                .groupBy(truncate_to_utc_hour("received_at").alias("hour_start"))
                .agg(
                    count("*").alias("invoices"),
                    *build_code_count_aggregates(*COUNT_COLUMNS),
                )
            )
            self.counts.write(counts, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()


class BankAccountRegistry(StreamJob):
    """Tracks each sender's bank accounts and the first invoice on which each account appeared."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = (
            "name_key string, bank_account string, "
            "first_invoice_id bigint, first_received_at timestamp, invoices bigint"
        )
        self.accounts = UpsertTable(
            spark, f"{output}/accounts", schema, _merge_accounts
        )

    def transform(self, fields: DataFrame) -> DataFrame:
        account_usages = fields.select(
            name_key("name").alias("name_key"),
            strip("bank_account").alias("bank_account"),
            col("invoice_id").alias("first_invoice_id"),
            col("received_at").alias("first_received_at"),
            lit(1).cast("bigint").alias("invoices"),
        )
        has_name_and_account = (col("name_key") != "") & (col("bank_account") != "")
        return account_usages.where(has_name_and_account).dropDuplicates(
            ["first_invoice_id"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.accounts.write(batch, batch_id)

    def read(self) -> DataFrame:
        """Return the registry. ``is_change`` flags every account except the sender's earliest."""
        accounts = self.accounts.read()
        first_seen = struct("first_received_at", "first_invoice_id")
        earliest_by_sender = accounts.groupBy("name_key").agg(
            F.min(first_seen).alias("earliest")
        )
        return lookup_join(accounts, earliest_by_sender, ["name_key"]).select(
            *accounts.columns, (first_seen != col("earliest")).alias("is_change")
        )


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in _COUNT_FIELDS)
    )


def _merge_accounts(accounts: DataFrame) -> DataFrame:
    earliest = F.min(struct("first_received_at", "first_invoice_id"))
    return accounts.groupBy("name_key", "bank_account").agg(
        earliest["first_invoice_id"].alias("first_invoice_id"),
        earliest["first_received_at"].alias("first_received_at"),
        F.sum("invoices").alias("invoices"),
    )
