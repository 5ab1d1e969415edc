"""Reading input tables and keeping intermediate ones where every executor finds them."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.session import ensure_checkpoint_dir, join_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{table}.parquet"))


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs no recomputation, and forgets the
    partitioning, so Spark may split skewed partitions of a later join. The files
    stay, like those of ``checkpoint()``, for as long as results may need them.
    """
    spark = df.sparkSession
    path = join_path(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, column: str) -> DataFrame:
    """``df`` with a number in ``column`` that is unique and the same in every scan.

    Rows read from files are numbered by file and place, which do not depend on how
    Spark splits the files among tasks. Any other table is numbered once and stored.
    """
    file, place = f"{column}_file", f"{column}_place"
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(place))
    except AnalysisException:
        return kept(df.withColumn(column, F.monotonically_increasing_id()), "numbered-rows")
    files = df.select(F.col("_metadata.file_path").alias(file)).distinct()
    files = files.withColumn(column, F.row_number().over(Window.orderBy(file)).cast("long"))
    joined = placed.join(F.broadcast(files), file)  # as long as the list of files, which the driver holds anyway
    return joined.withColumn(column, F.shiftleft(column, 36) + F.col(place)).drop(file, place)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
