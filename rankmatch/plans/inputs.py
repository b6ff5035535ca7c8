"""Shared inputs of the jobs: decoded requests, the loaded history, scanned logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.decode import decoded_requests, rejected_messages
from ..session import materialize
from ..sources.history import first_offered
from ..sources.logs import scan_matches, scan_sends
from ..sources.tables import read_table


def queue(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "queue_messages")


def decoded(spark: SparkSession, base: str) -> DataFrame:
    """Typed join requests, one per queue position that decodes."""
    return decoded_requests(queue(spark, base))


def decoded_once(spark: SparkSession, base: str) -> DataFrame:
    """The same, written to the shared folder, for jobs that read the requests several times."""
    return materialize(decoded(spark, base))


def rejects(spark: SparkSession, base: str) -> DataFrame:
    return rejected_messages(queue(spark, base))


def history(spark: SparkSession, base: str) -> DataFrame:
    """The history table as the bulk load leaves it: first offered row per player."""
    return first_offered(read_table(spark, base, "player_history"))


def matches_logged(spark: SparkSession, base: str) -> DataFrame:
    return scan_matches(read_table(spark, base, "match_log"))


def sends_logged(spark: SparkSession, base: str) -> DataFrame:
    return scan_sends(read_table(spark, base, "send_log"))
