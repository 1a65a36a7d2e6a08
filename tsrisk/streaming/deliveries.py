"""Track the temperature feed's delivered files in a ledger and derive the feed watermark from it."""

import logging
from dataclasses import astuple, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tsrisk.functions.times import DATE_PATTERN
from tsrisk.sinks.state import StateTable
from tsrisk.sources.files import read_files, readable_files
from tsrisk.sources.schemas import SCHEMAS
from tsrisk.sources.tables import create_local_table, create_empty_table
from tsrisk.storage import list_data_files, exists

logger = logging.getLogger(__name__)

_LEDGER_SCHEMA = """
    file string, readable boolean, readings bigint, first_received timestamp_ntz, last_received timestamp_ntz,
    last_ts timestamp_ntz, batch bigint, clock timestamp_ntz"""


@dataclass(frozen=True)
class Delivery:
    """Ledger entry for a file: the `batch` that ingested it, if any, and the feed watermark (`clock`) when recorded."""

    file: str
    readable: bool
    readings: int = 0
    first_received: datetime | None = None
    last_received: datetime | None = None
    last_ts: datetime | None = None
    batch: int | None = None
    clock: datetime | None = None


def get_feed_watermark(deliveries: list[Delivery]) -> datetime | None:
    """Return the time before which all readings are assumed to have been received."""
    return max(
        (delivery.clock for delivery in deliveries if delivery.clock), default=None
    )


class DeliveryLedger:
    """State table with one row per feed file, saved with each batch. It grows in step with the stream's file log."""

    def __init__(self, spark: SparkSession, feed_path: str, out_dir: str):
        self.spark, self.feed_path = spark, feed_path
        self.table = get_ledger_table(spark, out_dir)

    def after(self, batch_id: int) -> list[Delivery]:
        return [Delivery(*row) for row in self.table.read(batch_id).collect()]

    def enter(
        self, batch_id: int, known_deliveries: list[Delivery], batch_files: set[str]
    ) -> list[Delivery]:
        """Register new files and assign pending ones to this batch. A retried batch reuses its saved entries.

        The watermark advances to the latest arrival time in `batch_files`. Any pending file with an earlier arrival is
        ingested in the same batch, so the result does not depend on the order in which the stream reads a backlog.
        """
        if self.table.latest_version() >= batch_id:
            return self.after(batch_id)
        known_deliveries = [
            d for d in known_deliveries if d.readable or d.file not in batch_files
        ]
        known_deliveries += self._inspect(self.unknown_files(known_deliveries))
        arrival_times = [
            get_feed_watermark(known_deliveries),
            *(d.last_received for d in known_deliveries if d.file in batch_files),
        ]
        watermark = max(filter(None, arrival_times), default=None)

        def should_ingest(d: Delivery) -> bool:
            return d.batch is None and (
                d.file in batch_files
                or bool(watermark and (d.first_received or watermark) < watermark)
            )

        deliveries = [
            replace(d, batch=batch_id if should_ingest(d) else d.batch, clock=watermark)
            for d in known_deliveries
        ]
        self.table.write(
            create_local_table(self.spark, map(astuple, deliveries), _LEDGER_SCHEMA),
            batch_id,
        )
        return deliveries

    def unknown_files(self, known_deliveries: list[Delivery]) -> list[str]:
        return sorted(
            set(list_data_files(self.spark, self.feed_path))
            - {delivery.file for delivery in known_deliveries}
        )

    def readings(self, deliveries: list[Delivery]) -> DataFrame:
        """Read the deliveries that are readable and still exist. Any read error at this point fails the batch."""
        files = [
            d.file for d in deliveries if d.readings and exists(self.spark, d.file)
        ]
        return (
            read_files(self._reader(), files)
            if files
            else create_empty_table(self.spark, SCHEMAS["temp_readings"])
        )

    def _inspect(self, files: list[str]) -> list[Delivery]:
        agg_exprs = F.min("received_at"), F.max("received_at"), F.max("ts")
        aliased_exprs = (
            expr.alias(name)
            for expr, name in zip(agg_exprs, ("first", "last", "last_ts"))
        )
        file_stats = (
            readable_files(self._reader(), files, *aliased_exprs) if files else {}
        )
        for file in sorted(set(files) - file_stats.keys()):
            logger.error("This delivery is unreadable and is passed over: %s", file)
        return [
            (
                Delivery(file, True, row.rows, row.first, row.last, row.last_ts)
                if row
                else Delivery(file, file in file_stats)
            )
            for file, row in ((file, file_stats.get(file)) for file in files)
        ]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(SCHEMAS["temp_readings"])


def get_ledger_table(spark: SparkSession, out_dir: str) -> StateTable:
    return StateTable(spark, f"{out_dir}/state/deliveries", _LEDGER_SCHEMA)


def build_daily_summary(decisions: DataFrame, out_dir: str) -> DataFrame:
    """Return the daily delivery status and reading, decision and alert counts for the live monitor in `out_dir`.

    A file is assigned to the last date in its path, falling back to the date of its first arrival. A day's `delivery`
    is `ok`, `unreadable` if any of its files is unreadable, or `none` if it has no files.
    """
    path_date = F.regexp_extract("file", rf".*({DATE_PATTERN})", 1).try_cast("date")
    ledger = get_ledger_table(decisions.sparkSession, out_dir).read()
    daily_deliveries = ledger.groupBy(
        F.coalesce(path_date, F.col("first_received").cast("date")).alias("day")
    ).agg(
        F.expr("IF(bool_and(readable), 'ok', 'unreadable') AS delivery"),
        F.sum("readings").alias("readings"),
    )
    daily_decisions = decisions.groupBy(
        F.col("polled_at").cast("date").alias("day")
    ).agg(
        F.count("*").alias("decisions"),
        F.count_if("alert_triggered").alias("triggered"),
        F.count_if("alert_sent").alias("sent"),
    )
    return (
        daily_deliveries.join(daily_decisions, "day", "full").fillna("none").fillna(0)
    )
