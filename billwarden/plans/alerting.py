"""Alert delivery using the outbox pattern, with a receipt recorded for each attempt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, isnotnull, isnull

from billwarden import schemas
from billwarden.functions.times import resolve_run_timestamp
from billwarden.operators.alerts import (
    compose_alerts,
    compose_digests,
    daily_digests,
    send_messages,
)
from billwarden.operators.validation import failures
from billwarden.operators.verdict_lines import parse_lines, valid_verdicts
from billwarden.scaling.chunks import iter_chunks
from billwarden.services.mail import Addresses, Transport
from billwarden.sources.storage import materialize
from billwarden.sources.stores import ParquetTable, ProgressTable, exclude_existing_keys


class DeliveryError(RuntimeError):
    """Raised when some messages fail to send. They stay in the outbox for the next run to retry."""


class MessageDispatcher:
    """Sends messages and tracks their delivery in a receipts table under ``folder``.

    With a connection limit, each connection sends about ``per_connection`` messages per commit.
    """

    def __init__(
        self, spark: SparkSession, folder: str, per_connection: int = 50
    ) -> None:
        self.per_connection = per_connection
        self.receipts = ProgressTable(spark, f"{folder}/receipts", schemas.RECEIPT)

    def deliver(
        self,
        messages: DataFrame,
        transport: Transport,
        max_connections: int | None = None,
    ) -> None:
        """Send undelivered messages over at most ``max_connections`` concurrent connections.

        The limit defaults to the transport's own. With a limit, messages are sent in chunks and
        receipts are committed after each chunk. Delivery is at-least-once: only interrupted tasks
        resend their messages, and they reuse the same message ids.
        """
        pending = exclude_existing_keys(messages, self.delivered(), ["message_id"])
        chunks = [pending]
        run_timestamp = resolve_run_timestamp()
        if max_connections := max_connections or getattr(
            transport, "connections", None
        ):
            bounded_chunks = iter_chunks(
                pending, "message_id", max_connections * self.per_connection
            )
            chunks = (
                chunk.repartition(max_connections, "message_id")
                for chunk in bounded_chunks
            )
        for chunk in chunks:
            self.receipts.append(
                send_messages(chunk, transport).withColumn(
                    "attempted_at", run_timestamp
                )
            )
        failed_attempts = self.receipts.read().where(
            isnotnull("error") & (col("attempted_at") == run_timestamp)
        )
        if first_failure := failed_attempts.first():
            raise DeliveryError(
                f"{failed_attempts.count()} message(s) not delivered: {first_failure.error}"
            )

    def delivered(self) -> DataFrame:
        """Return the receipts of messages that a transport accepted."""
        return self.receipts.read().where(isnull("error"))

    def recorded(self) -> DataFrame:
        """Return the messages as ``recording_transport`` received them."""
        message = from_json("answer", schemas.MESSAGE).alias("message")
        return self.delivered().select(message).select("message.*")


class Outbox:
    """Stores a job's outgoing messages under ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str = schemas.MESSAGE
    ) -> None:
        self.messages = ParquetTable(spark, f"{folder}/outbox", schema)
        self.courier = MessageDispatcher(spark, folder)

    def post(self, messages: DataFrame) -> None:
        """Append the messages that are not already in the outbox."""
        # The id alone identifies a message. The timestamp, if present, avoids scanning older rows.
        keys = [key for key in ("message_id", "checked_at") if key in messages.columns]
        self.messages.append_missing(messages, keys)

    def deliver(self, transport: Transport, max_connections: int | None = None) -> None:
        """Send all undelivered messages."""
        self.courier.deliver(self.messages.read(), transport, max_connections)


def send_alerts(
    lines: DataFrame, output_dir: str, addresses: Addresses, transport: Transport
) -> Outbox:
    """Enqueue and deliver an alert for each failed verdict line. Reruns are idempotent."""
    outbox = Outbox(
        lines.sparkSession, output_dir, schemas.with_invoice_id(schemas.ALERT)
    )
    outbox.post(compose_alerts(_parse_failures(lines), addresses))
    outbox.deliver(transport)
    return outbox


def post_digests(lines: DataFrame, outbox: Outbox, addresses: Addresses) -> DataFrame:
    """Enqueue one message per sender and day with failures, and return the digests.

    If late-arriving failures change the counts of an earlier digest, a follow-up is enqueued.
    """
    digests = materialize(daily_digests(_parse_failures(lines)))
    outbox.post(compose_digests(digests, addresses))
    return digests


def _parse_failures(lines: DataFrame) -> DataFrame:
    return failures(valid_verdicts(parse_lines(lines))).distinct()
