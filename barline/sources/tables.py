"""Declared schemas of the input tables and readers that apply them.

Readers always pass the declared schema (no inference), turn floating-point NaN
into SQL null (Spark orders NaN above every number, which would make ``NaN > x``
true), and leave filtering to the caller so that Catalyst pushes predicates and
column pruning down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_BARS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("interval", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("AdjClose", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
    T.StructField("Dividends", T.DoubleType()),
    T.StructField("StockSplits", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TRADES_SCHEMA = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("conditions", T.ArrayType(T.StringType())),
    T.StructField("received_at", T.TimestampType()),
])

SIGNALS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("signal", T.DoubleType()),
    T.StructField("submitted_at", T.TimestampType()),
])

OUTCOME_LABELS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("model", T.StringType()),
    T.StructField("y_true", T.IntegerType()),
])

LOAD_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("auto_adjust", T.BooleanType()),
    T.StructField("force_refresh", T.BooleanType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {
    "price_bars": PRICE_BARS_SCHEMA,
    "trades": TRADES_SCHEMA,
    "signals": SIGNALS_SCHEMA,
    "outcome_labels": OUTCOME_LABELS_SCHEMA,
    "load_requests": LOAD_REQUESTS_SCHEMA,
}


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; null and numbers pass through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def clear_nans(df: DataFrame) -> DataFrame:
    """Apply :func:`nan_to_null` to every float/double column, keeping names and order."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema, NaN as null."""
    schema = SCHEMAS[name]
    return clear_nans(spark.read.schema(schema).parquet(table_location(data_dir, name)))


MICRO_BATCH_BYTES = 256 << 20


def read_arrivals(spark: SparkSession, schema: T.StructType, source_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving files as a stream, oldest first, with the declared schema, NaN as null.

    A micro-batch takes ``MICRO_BATCH_BYTES`` of files, or the given number of them. Each has
    fixed costs, which shouldn't grow with the number of files that the same rows come in.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    return clear_nans(reader.parquet(source_dir))


def read_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")


def read_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signals")


def read_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outcome_labels")


def read_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_requests")
