"""Delivery of alert messages to a caller-supplied sender.

A sender is any picklable callable ``sender(key, body) -> bool`` that posts one JSON body (for a
chat webhook, ``{"text": ...}``) and reports success. Sending happens on the executors, one
partition at a time. A failed or raising send is logged and not retried, and never fails the task,
so the stream keeps running. Each message carries the response id as its key, so a receiver can
recognise a message sent twice when Spark retries a task.
"""

from __future__ import annotations

import json
import logging
import sys
import urllib.request
from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame

log = logging.getLogger("spreadledger.alerts")

Sender = Callable[[str, dict], bool]


def deliver(rows: Iterable, sender: Sender) -> tuple[int, int]:
    """Send each (response_id, text) row; returns (sent, failed)."""
    sent = failed = 0
    for row in rows:
        key = str(row["response_id"])
        try:
            ok = sender(key, {"text": row["text"]})
        except Exception as exc:
            ok = False
            log.error("Alert %s could not be sent: %s", key, exc)
        if ok:
            sent += 1
        else:
            failed += 1
            log.error("Alert %s was not accepted by the receiver", key)
    return sent, failed


def send_alerts(alerts: DataFrame, sender: Sender) -> None:
    """Post every alert row (response_id, text) from the executors holding it."""
    alerts.select("response_id", "text").foreachPartition(lambda rows: deliver(rows, sender))


class LoggingSender:
    """Writes each message to the executor log and reports success; for dry runs and audits."""

    def __call__(self, key: str, body: dict) -> bool:
        log.info("alert %s: %s", key, body.get("text"))
        return True


class WebhookSender:
    """Posts ``body`` as JSON to a webhook URL given by the caller; no default endpoint exists."""

    def __init__(self, url: str, timeout: float = 10.0):
        self.url = url
        self.timeout = timeout

    def __call__(self, key: str, body: dict) -> bool:
        request = urllib.request.Request(
            self.url,
            data=json.dumps(body).encode("utf-8"),
            headers={"Content-Type": "application/json", "Idempotency-Key": key},
            method="POST",
        )
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return response.status == 200


# Delivery runs in executor Python workers; shipping this module by value means the workers need
# only PySpark, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
