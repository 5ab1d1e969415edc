"""Report, feed, message and snapshot writers.

Writers run in Spark: lines are formatted by executors with built-in
functions (``to_csv``, ``concat``) and written by ``DataFrameWriter``. A
snapshot or report is written under a new folder and a ``_PUBLISHED`` marker
is added last, so readers never see a half-written result and a retried
batch simply rewrites its own folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.session import path_exists


def _publish_marker(spark, path: str) -> None:
    spark.createDataFrame([("published",)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path.rstrip('/')}/_PUBLISHED")


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new Parquet snapshot folder and publish it."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/data")
    _publish_marker(df.sparkSession, path)
    return path


def write_titled_csv(sections: Sequence[tuple[str, DataFrame, Sequence[str]]], path: str,
                     no_data: str = "No data") -> str:
    """One CSV text output holding a titled section per (title, frame, sort columns).

    Each section is a title line, a header line and its rows in the given
    order; an empty section gets a ``no_data`` line instead of rows. Reports
    cover one day or month, so the final text is gathered into one file.
    """
    spark = sections[0][1].sparkSession
    parts = []
    for idx, (title, df, order) in enumerate(sections):
        header = ",".join(df.columns)
        body = df.select(F.to_csv(F.struct(*[F.col(c).cast("string") for c in df.columns])).alias("line"),
                         F.struct(*[F.col(c) for c in order]).alias("k"))
        rows = body.select(F.lit(idx).alias("s"), F.lit(2).alias("kind"),
                           F.row_number().over(Window.orderBy("k")).alias("n"), "line")
        counts = rows.groupBy("s").count()
        fixed = spark.createDataFrame([(idx, 0, 0, title), (idx, 1, 0, header), (idx, 3, 0, no_data)],
                                      "s int, kind int, n int, line string")
        fixed = fixed.join(counts, "s", "left").where((F.col("kind") < 3) | F.col("count").isNull()).drop("count")
        parts.append(rows.select("s", "kind", F.col("n").cast("int"), "line").unionByName(fixed))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out.orderBy("s", "kind", "n").select("line").coalesce(1).write.mode("overwrite").text(f"{path.rstrip('/')}/data")
    _publish_marker(spark, path)
    return path


def publish_messages(df: DataFrame, subject: str, path: str) -> str:
    """Append one JSON message per row to a message folder: ``{"subject": .., "payload": {..}}``."""
    payload = F.struct(*[F.col(c) for c in df.columns]).alias("payload")
    df.select(F.to_json(F.struct(F.lit(subject).alias("subject"), payload)).alias("value")) \
        .write.mode("append").text(path)
    return path


def publish_once(df: DataFrame, subject: str, path: str) -> str:
    """Like ``publish_messages``, for a folder that belongs to one run: a finished run is not published again.

    Spark marks a folder when all its files are in place, so a run that stopped half-way is published in full.
    """
    if not path_exists(df.sparkSession, f"{path.rstrip('/')}/_SUCCESS"):
        publish_messages(df, subject, path)
    return path
