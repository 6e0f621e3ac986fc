"""Tests for alert publishing and delivery across reruns, rejected messages and crashes."""

import smtplib
import sys
import time
import uuid
from contextlib import nullcontext

import pytest

from billwarden import schemas
from billwarden.plans.alerting import MessageDispatcher
from tests.support import at, rows


@pytest.fixture
def lines(spark):
    verdicts = [
        (1, at(), "Foo, Inc,2"),
        (1, at(), "Foo, Inc,2"),
        (1, at(hours=1), "FOO, INC,3"),
    ]
    verdicts += [(2, at(), "Bar,4"), (3, at(), "Bar,1"), (4, at(), "-1")]
    return spark.createDataFrame(verdicts, schemas.TABLES["verdict_lines"])


def test_delivery_respects_transport_connection_limit(spark, tmp_path):
    def transport():
        connection_id = uuid.uuid4().hex
        return nullcontext(lambda message: connection_id)

    transport.connections = 2
    dispatcher = MessageDispatcher(spark, str(tmp_path))
    messages = [(str(i), "from", "to", "subject", "body") for i in range(40)]
    dispatcher.deliver(
        spark.createDataFrame(messages, schemas.MESSAGE).repartition(8), transport
    )
    connection_ids = rows(dispatcher.delivered().select("answer"))
    assert (len(connection_ids), len(set(connection_ids))) == (40, 2)
