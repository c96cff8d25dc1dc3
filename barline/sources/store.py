"""A lasting store of loaded bars: results are kept from run to run and replaced where they change.

A run writes the bars that it built into a folder of its own (``bars/part=...``), then the versions
of the results that it changed (``versions/part=...``), and last a row in ``runs``, which makes them
visible at once. A version names the months of its result that were written with it; the other
months stay where earlier versions put them. Readers join the newest copy of every month to its
folder, so they never see an older or a half-written one, and a run that failed leaves nothing
visible behind. A folder that holds nothing of any newest version is retired: ``retired_parts``
names it, and the run that made it removes it.

Two ways to fill it:

* ``materialize_requests`` keys results by the parameters of a request: the first request of a
  key builds its result, one that forces a refresh replaces it, and all others read what is stored;
* ``keep_requests_current`` keys them by request, and on every run replaces those that new
  deliveries have changed, reading and writing only the months concerned.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.operators.cleaning import complete_rows
from barline.session import drop_table, path_exists, write_table, written_here
from barline.sources.loading import (
    BAR_COLS, cache_keys, changed_months, kept_deliveries, load_months, load_requests, request_windows, symbol_spans,
    window_months)

_BARS = ("key string, symbol string, ts timestamp, Open double, High double, Low double, "
         "Close double, Volume bigint, month date, part string")
_VERSIONS = ("key string, version int, n_rows bigint, n_new bigint, n_changed bigint, "
             "n_gone bigint, months array<date>, part string")
_RUNS = "until timestamp, finished_at timestamp, part string"
VALUES = BAR_COLS[2:]


def _read(spark: SparkSession, store_dir: str, table: str, schema: str) -> DataFrame:
    path = f"{store_dir}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def finished_runs(spark: SparkSession, store_dir: str) -> DataFrame:
    """``until, finished_at, part`` of every run; until is null for runs without an end of time."""
    return _read(spark, store_dir, "runs", _RUNS)


def all_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every version that a finished run has written, with what it changed."""
    runs = finished_runs(spark, store_dir).select("part")
    return _read(spark, store_dir, "versions", _VERSIONS).join(runs, "part", "left_semi")


def current_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """The newest version of every key and where it lies: ``key, version, n_rows, part``."""
    newest = F.max(F.struct("version", "n_rows", "part")).alias("newest")
    return all_versions(spark, store_dir).groupBy("key").agg(newest).select("key", "newest.*")


def _current_months(versions: DataFrame) -> DataFrame:
    """Where the newest copy of every month of a result lies: ``key, month, part``."""
    months = versions.select("key", F.explode("months").alias("month"), F.struct("version", "part").alias("at"))
    return months.groupBy("key", "month").agg(F.max("at.version").alias("version"), F.max_by("at.part", "at.version").alias("part")).drop("version")


def current_results(spark: SparkSession, store_dir: str) -> DataFrame:
    """The bars of every key's newest version: ``key, symbol, ts`` and the values."""
    return _stored_months(spark, store_dir, _current_months(all_versions(spark, store_dir))).drop("month")


def _stored_months(spark: SparkSession, store_dir: str, months: DataFrame) -> DataFrame:
    return _read(spark, store_dir, "bars", _BARS).join(months, ["part", "key", "month"], "left_semi").drop("part")


def retired_parts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Folders (``part``) that hold only replaced results."""
    versions = all_versions(spark, store_dir)
    used = current_versions(spark, store_dir).select("part").union(_current_months(versions).select("part"))
    return versions.select("part").distinct().join(used, "part", "left_anti")


def _retire(spark: SparkSession, store_dir: str) -> None:
    """Remove the retired folders that this process has written."""
    for row in retired_parts(spark, store_dir).collect():  # at most one for each run
        path = f"{store_dir}/bars/part={row.part}"
        if written_here(path):
            drop_table(spark, path)


def _store_bars(bars: DataFrame, store_dir: str, part: str) -> DataFrame:
    """Write a run's bars; nobody sees them until their versions are published."""
    month = F.date_trunc("MONTH", "ts").cast("date").alias("month")
    return write_table(bars.select("key", *BAR_COLS, month), f"{store_dir}/bars/part={part}")


def _publish(versions: DataFrame, store_dir: str, part: str, until: datetime | None) -> DataFrame:
    """Store the versions of a run, then make them visible with their bars; returns the versions."""
    spark = versions.sparkSession
    versions = write_table(versions, f"{store_dir}/versions/part={part}")
    if versions.isEmpty():
        drop_table(spark, f"{store_dir}/bars/part={part}")
    run = spark.range(1).select(F.lit(until).cast("timestamp").alias("until"),
                                F.current_timestamp().alias("finished_at"))
    write_table(run.coalesce(1), f"{store_dir}/runs/part={part}")
    _retire(spark, store_dir)
    return versions


def plan_actions(requests: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """``request_id, cache_key, action`` for every valid request, in the order of their times.

    ``stored`` has the keys (``key``) that are in the store already.
    """
    keyed = cache_keys(requests)
    known = F.lit(False)
    if stored is not None:
        keyed = keyed.join(stored.select(F.col("key").alias("cache_key"), F.lit(True).alias("_known")), "cache_key", "left")
        known = F.col("_known").isNotNull()
    first = F.row_number().over(Window.partitionBy("cache_key").orderBy("requested_at", "request_id")) == 1
    action = (F.when(first & ~known, F.lit("build")).when(~first & F.col("force_refresh"), F.lit("rebuild"))
              .when(known & F.col("force_refresh"), F.lit("rebuild")).otherwise(F.lit("reuse")))
    return keyed.withColumn("action", action).select("request_id", "cache_key", "action")


def materialize_requests(requests: DataFrame, price_bars: DataFrame, store_dir: str) -> DataFrame:
    """``request_id, cache_key, action, n_rows``: serve every valid request from the store.

    Results that are missing or must be refreshed are built first. Several refreshes of one key
    in a run give the same result, since all see the same bars, so it is written once.
    """
    spark = requests.sparkSession
    before = current_versions(spark, store_dir)
    actions = write_table(plan_actions(requests, before), f"{store_dir}/actions/{uuid.uuid4().hex}")
    builds = actions.where("action <> 'reuse'").groupBy(F.col("cache_key").alias("key")).agg(F.min("request_id").alias("request_id"))
    part = uuid.uuid4().hex
    loaded = _store_bars(load_requests(requests.join(builds, "request_id", "left_semi"), price_bars).join(builds, "request_id"),
                         store_dir, part)
    sizes = loaded.groupBy("key").agg(F.count("*").alias("n_rows"), F.collect_set("month").alias("now"))
    # a new result replaces all months of the one before, also those it has no bars in
    was = all_versions(spark, store_dir).select("key", F.explode("months").alias("month")).groupBy("key").agg(F.collect_set("month").alias("was"))
    none = F.array().cast("array<date>")
    versions = (builds.join(sizes, "key", "left").join(before.select("key", "version"), "key", "left").join(was, "key", "left").select(
        "key", (F.coalesce("version", F.lit(0)) + 1).alias("version"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        *[F.lit(None).cast("bigint").alias(c) for c in ("n_new", "n_changed", "n_gone")],
        F.array_union(F.coalesce("now", none), F.coalesce("was", none)).alias("months")))
    _publish(versions, store_dir, part, None)
    stored = current_results(spark, store_dir).groupBy(F.col("key").alias("cache_key")).agg(F.count("*").alias("n_rows"))
    return actions.join(stored, "cache_key", "left").select(
        "request_id", "cache_key", "action", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def _months_to_load(requests: DataFrame, seen: DataFrame, since: datetime | None) -> DataFrame:
    """Which months a run has to load: all of new requests, of others those that may have changed."""
    complete = complete_rows(seen)
    windows = request_windows(requests, symbol_spans(complete, since))
    anew = F.lit(True) if since is None else F.col("requested_at") >= since
    months = window_months(windows.where(anew)).withColumn("_part", F.lit(None).cast("timestamp"))
    return months if since is None else months.unionByName(changed_months(windows.where(~anew), complete, since))


def keep_requests_current(requests: DataFrame, price_bars: DataFrame, store_dir: str, until: datetime) -> DataFrame:
    """One run: bring every request's stored bars up to what was delivered before ``until``.

    Requests that are new since the last run are loaded as a whole, others only in the months that
    deliveries since may have changed; a new version is written where a bar or value differs from
    the stored one. Returns the versions written: ``key`` (the request's id as text), ``version``,
    ``n_rows``, the bars that are new, changed and gone against the version before, and ``months``.
    """
    spark, part = requests.sparkSession, uuid.uuid4().hex
    since = finished_runs(spark, store_dir).agg(F.max("until")).first()[0]
    seen, asked = price_bars.where(F.col("fetched_at") < until), requests.where(F.col("requested_at") < until)
    key = F.col("request_id").cast("string").alias("key")
    # written, so that the joins below know how few rows these are
    months_at, old_at = (f"{store_dir}/{name}/{part}" for name in ("months", "replaced"))
    months = write_table(_months_to_load(asked, seen, since), months_at)
    needed = months.select(F.col("sym").alias("symbol"), "_month").distinct()
    bars = seen.withColumn("_month", F.date_trunc("MONTH", "ts")).join(needed, ["symbol", "_month"], "left_semi").drop("_month")
    loaded = _store_bars(load_months(months, kept_deliveries(bars)).withColumn("key", F.col("request_id").cast("string")), store_dir, part)
    again = months.where("_part is not null").select(key, F.col("_part").cast("date").alias("month")).distinct()
    before = all_versions(spark, store_dir)
    old_months = write_table(_current_months(before.join(again.select("key").distinct(), "key", "left_semi"))
                             .join(again, ["key", "month"], "left_semi"), old_at)
    values = F.struct(*VALUES)
    both = (loaded.join(again, ["key", "month"], "left_semi").select("key", "month", "ts", values.alias("now"))
            .join(_stored_months(spark, store_dir, old_months).select("key", "month", "ts", values.alias("was")), ["key", "month", "ts"], "full"))
    is_now, was = F.col("now").isNotNull(), F.col("was").isNotNull()
    changed = both.groupBy("key", "month").agg(
        F.count_if(is_now & ~was).alias("n_new"), F.count_if(is_now & was & (F.col("now") != F.col("was"))).alias("n_changed"),
        F.count_if(was & ~is_now).alias("n_gone"))
    whole = loaded.join(again, ["key", "month"], "left_anti").groupBy("key", "month").agg(
        F.count("*").alias("n_new"), *[F.lit(0).cast("bigint").alias(c) for c in ("n_changed", "n_gone")])
    counts = (whole.unionByName(changed.where("n_new + n_changed + n_gone > 0")).groupBy("key").agg(
        *[F.sum(c).alias(c) for c in ("n_new", "n_changed", "n_gone")], F.collect_set("month").alias("months")))
    newest = before.groupBy("key").agg(F.max("version").alias("version"), F.max_by("n_rows", "version").alias("had"))
    versions = counts.join(newest, "key", "left").select(
        "key", (F.coalesce("version", F.lit(0)) + 1).alias("version"),
        (F.coalesce("had", F.lit(0)) + F.col("n_new") - F.col("n_gone")).alias("n_rows"), "n_new", "n_changed", "n_gone", "months").where("n_rows > 0")
    written = _publish(versions, store_dir, part, until)
    drop_table(spark, months_at)
    drop_table(spark, old_at)
    return written
