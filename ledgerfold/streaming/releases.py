"""Paid filings that wait in a stream until their time comes.

A timer is set for each filing in the stream's state and fires when the clock
passes it. The clock is a second input: every run adds its own time to it, so a
filing is released by the first run after its time, once, also after a restart.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerfold.session import join_path
from ledgerfold.sources.sinks import publish_once
from ledgerfold.streaming.feeds import await_caught_up
from ledgerfold.streaming.state import BucketedTable

PAID = "payment_id string, paid_at timestamp"
CLOCK_SCHEMA = f"{PAID}, clock timestamp"
#: Times are microseconds since 1970, as effective dates may lie beyond the range of pandas timestamps.
TIMES = "filing_id bigint, paid_at bigint, effective_date bigint"
OUTPUT = f"payment_id string, {TIMES}, release_at bigint, released boolean, published boolean"
OUTPUT_COLUMNS = [column.split()[0] for column in OUTPUT.split(", ")]
#: Stands for null inside the stream, as pandas turns whole numbers beside nulls into inexact ones. It lies before every time.
UNKNOWN = -(1 << 62)
RELEASES_SCHEMA = "payment_id string, filing_id bigint, paid_at timestamp, release_at timestamp, released boolean"


def _hold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in payments of one token, or release its filing when the timer fires.

    Yields a row whenever something about the token changed. ``published`` marks the one
    row with which a filing is released. A token without a filing sets no timer.
    """
    if key[0] is None:  # the clock itself
        return
    before = state.get if state.exists else None
    filing_id, paid_at, effective, released = before or (UNKNOWN, UNKNOWN, UNKNOWN, False)
    for frame in frames:
        for row in frame.itertuples():
            paid_at = min((int(t) for t in (paid_at, row.paid_at) if t != UNKNOWN), default=UNKNOWN)
            if filing_id == UNKNOWN:
                filing_id, effective = int(row.filing_id), int(row.effective_date)
    release_at = UNKNOWN if filing_id == UNKNOWN else max(paid_at, effective)
    was_released = released
    if release_at != UNKNOWN and not released:
        fires_at = -(-release_at // 1000)
        released = state.hasTimedOut or fires_at < state.getCurrentWatermarkMs()
        if not released:
            state.setTimeoutTimestamp(max(1, fires_at))
    after = (filing_id, paid_at, effective, released)
    state.update(after)
    if after != before:
        yield pd.DataFrame([(key[0], *after[:3], release_at, released, released and not was_released)], columns=OUTPUT_COLUMNS)


def _strike_clock(spark: SparkSession, path: str, unknown: DataFrame, now: datetime) -> None:
    """Tell the stream the time, and hand it the tokens again whose filing was unknown."""
    now = now if now.tzinfo else now.replace(tzinfo=timezone.utc)
    tick = spark.createDataFrame([(None, None, now + timedelta(milliseconds=1))], CLOCK_SCHEMA)  # timers fire before the clock's time
    tick.unionByName(unknown.select("payment_id", "paid_at"), allowMissingColumns=True).write.mode("append").parquet(path)


def release_in_time(payments: DataFrame, filings: DataFrame, state_dir: str, now: datetime) -> DataFrame:
    """Run the stream of completed ``payments`` (payment_id, paid_at) up to ``now`` and return all paid filings.

    One row per token (``RELEASES_SCHEMA``): a filing is released at the later of its first payment and its
    effective date, as stored when the payment came in; a message to the filer is then written to
    ``state_dir/published``. ``filings`` has a row per payment_id with filing_id and effective_date. Tokens
    whose filing is not stored yet have no filing_id and are looked up again by the next run.
    """
    spark = payments.sparkSession
    table = BucketedTable(join_path(state_dir, "releases"), RELEASES_SCHEMA, ["payment_id"])
    clock_path = join_path(state_dir, "clock")
    _strike_clock(spark, clock_path, table.rows(spark).where("filing_id is null"), now)
    clock = spark.readStream.schema(CLOCK_SCHEMA).parquet(clock_path)
    arriving = payments.select("payment_id", "paid_at", F.lit(None).cast("timestamp").alias("clock")).unionByName(clock)
    numbers = {"filing_id": F.col("filing_id"), "paid_at": F.unix_micros("paid_at"), "effective_date": F.unix_micros("effective_date")}
    matched = arriving.join(filings, "payment_id", "left").select(
        "payment_id", *(F.coalesce(c, F.lit(UNKNOWN)).alias(n) for n, c in numbers.items()), "clock")
    held = matched.withWatermark("clock", "0 seconds").groupBy("payment_id").applyInPandasWithState(
        _hold, OUTPUT, f"{TIMES}, released boolean", "update", GroupStateTimeout.EventTimeTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        known = {c: F.nullif(F.col(c), F.lit(UNKNOWN)) for c in ("filing_id", "paid_at", "release_at")}
        changed = batch.select("payment_id", known["filing_id"].alias("filing_id"), F.timestamp_micros(known["paid_at"]).alias("paid_at"),
                               F.timestamp_micros(known["release_at"]).alias("release_at"), "released")
        table.update(changed, batch_id, lambda rows: rows.join(changed, "payment_id", "left_anti").unionByName(changed))
        due = batch.where("published").select(F.struct(F.col("filing_id").alias("id")).alias("filing"))
        publish_once(due, "entity.filer", join_path(state_dir, "published", f"batch={batch_id}"))
        batch.unpersist()

    await_caught_up(held.writeStream.outputMode("update").foreachBatch(handle).trigger(availableNow=True)
                    .option("checkpointLocation", join_path(state_dir, "waiting")).start())
    return table.rows(spark).drop("bucket")
