"""Streaming jobs that keep stored results current while the inputs arrive.

Every job is a ``foreachBatch`` sink of a Structured Streaming query whose
checkpoint (under the caller's checkpoint folder) records source progress, so
a restart neither loses nor repeats input.  All writes are idempotent: a
micro-batch that is replayed after a crash rewrites the same rows.

- :func:`run_transfer_counts`: running kit-transfer and patch counts per
  request, kept by Spark's streaming aggregation state and upserted by
  request id.
- :func:`run_patch_state`: current specimen, panel code and status per
  request and field, merged newest-wins (ties kept).
- :func:`run_order_alerts`: each new request that repeats an earlier arrival
  raises one alert, stored with the batch it came in.
- :func:`run_duplicate_history`: requests land batch by batch; the report
  dates whose lookback a batch touches are recomputed from everything landed
  and their history partitions replaced.
- :func:`run_daily_reports`: the same for the stored daily report, fed by a
  union of the request and change-log streams; a patch re-runs the dates of
  its request.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordecho.config import DEFAULT_CONFIG, ReportConfig
from ordecho.functions.names import identity_key, is_named
from ordecho.functions.timefn import covered_report_dates
from ordecho.operators.latest import keep_group_max
from ordecho.plans import alerts as AL
from ordecho.plans import changelog as CL
from ordecho.plans import report as RP
from ordecho.session import stored_briefly
from ordecho.sources import report_store as RS
from ordecho.sources.tables import SCHEMAS, FrameTables, Tables
from ordecho.streaming import keyed_store as KS

HISTORY_SCHEMA = T.StructType([T.StructField("report_date", T.DateType()), T.StructField("id", T.LongType())])


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str,
           output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- transfer counts ------------------------------------------------------------

def run_transfer_counts(patch_stream: DataFrame, store: str, checkpoint: str, cfg: ReportConfig = DEFAULT_CONFIG,
                        buckets: int = 64, available_now: bool = True) -> StreamingQuery:
    """Keep per-request totals (transfer_patches, patches) of the change-log stream in ``store``.

    The totals are Spark streaming state (exactly once across restarts); each
    micro-batch upserts the totals of the requests it touched, which is
    idempotent because totals, not increments, are written.
    """
    totals = patch_stream.groupBy("order_request_id").agg(
        F.count_if(F.col("created_by_endpoint") == cfg.transfer_endpoint).cast("bigint").alias("transfer_patches"),
        F.count(F.lit(1)).alias("patches"))

    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        cols = ["order_request_id", "transfer_patches", "patches"]
        if old is None:
            return new.select(*cols)
        return old.select(*cols).join(new.select("order_request_id"), "order_request_id", "left_anti").unionByName(
            new.select(*cols))

    def handle(batch: DataFrame, batch_id: int) -> None:
        KS.upsert(batch, store, ["order_request_id"], buckets, merge)

    return _start(totals, handle, checkpoint, available_now, "transfer_counts", output_mode="update")


def transfer_counts(requests: DataFrame, store: str) -> DataFrame:
    """One row per request with the stored totals, 0 when it has no patches."""
    stored = KS.read(requests.sparkSession, store)
    if stored is None:
        stored = requests.sparkSession.createDataFrame(
            [], "order_request_id bigint, transfer_patches bigint, patches bigint")
    return requests.select("id").join(stored.withColumnRenamed("order_request_id", "id"), "id", "left").select(
        "id", F.coalesce("transfer_patches", F.lit(0)).cast("bigint").alias("transfer_patches"),
        F.coalesce("patches", F.lit(0)).cast("bigint").alias("patches"))


# --- current fields -------------------------------------------------------------

FIELD_COLUMNS = ["order_request_id", "field", "patch_id", "created_at", "value", "value2"]


def _newest(rows: DataFrame) -> DataFrame:
    return keep_group_max(rows.dropDuplicates(["order_request_id", "field", "patch_id"]),
                          ["order_request_id", "field"], "created_at")


def run_patch_state(patch_stream: DataFrame, store: str, checkpoint: str, buckets: int = 64,
                    available_now: bool = True) -> StreamingQuery:
    """Merge each change-log batch into the current-field state table ``store``.

    Per (request, field) the table keeps the mentions with the newest
    created_at, ties included; an older late patch changes nothing, a tied
    one is added, a newer one replaces the field's rows.
    """
    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new.select(*FIELD_COLUMNS)
        if old is not None:
            rows = old.select(*FIELD_COLUMNS).unionByName(rows)
        return _newest(rows)

    def handle(batch: DataFrame, batch_id: int) -> None:
        mentions = CL.field_mentions(CL.parsed_patches(batch))
        KS.upsert(_newest(mentions), store, ["order_request_id", "field"], buckets, merge)

    return _start(patch_stream, handle, checkpoint, available_now, "patch_state")


def patch_state(spark: SparkSession, store: str) -> DataFrame:
    stored = KS.read(spark, store)
    if stored is None:
        return spark.createDataFrame([], "order_request_id bigint, field string, patch_id bigint, "
                                         "created_at timestamp, value string, value2 string")
    return stored.select(*FIELD_COLUMNS)


# --- landed inputs and affected report dates -----------------------------------------

def land(batch: DataFrame, landing: str, batch_id: int) -> None:
    """Store a micro-batch's rows under ``batch_id=<n>`` (replacing a replayed batch)."""
    (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(landing))


def landed(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Everything landed so far, with the declared schema of table ``name``."""
    schema = SCHEMAS[name]
    if not RS.path_exists(spark, landing):
        return spark.createDataFrame([], schema)
    return spark.read.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])).parquet(
        landing).select(*schema.fieldNames())


def affected_dates(requests: DataFrame, first: dt.date, last: dt.date,
                   cfg: ReportConfig = DEFAULT_CONFIG) -> list[dt.date]:
    """Report dates in [first, last] whose lookback holds one of these named requests."""
    dates = (requests.where(is_named())
             .select(F.explode(covered_report_dates(F.col("created_at"), first, last, cfg.lookback_days))
                     .alias("d")).distinct())
    return sorted(r[0] for r in dates.collect())


# --- alerts at entry ---------------------------------------------------------------

ALERTS = "id bigint, product_id bigint, clinic_id bigint, created_at timestamp, earlier_requests bigint, repeats_id bigint"
ARRIVALS = ("id bigint, created_at timestamp, ikey struct<first: string, last: string, dob: date, part: bigint>, "
            "batch_id bigint")


def run_order_alerts(request_stream: DataFrame, store: str, landing: str, checkpoint: str,
                     cfg: ReportConfig = DEFAULT_CONFIG, available_now: bool = True) -> StreamingQuery:
    """Raise an alert for each named request that repeats an earlier arrival of the same patient and product.

    Requests must arrive by ascending id.  What a later request brings never
    changes an alert, so each batch only adds its own; a replayed batch
    replaces what it had written.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        named = batch.where(is_named()).select("id", "product_id", "clinic_id", "created_at", identity_key().alias("ikey"))
        with stored_briefly(named, "arrivals") as new:
            spark = new.sparkSession
            earlier = (spark.read.schema(ARRIVALS).parquet(landing).where(F.col("batch_id") < batch_id).drop("batch_id")
                       if RS.path_exists(spark, landing) else spark.createDataFrame([], ARRIVALS).drop("batch_id"))
            with stored_briefly(AL.compared_orders(new, earlier, cfg.max_gap_days), "compared-arrivals") as rows:
                land(new.drop("ikey").join(AL.repeated_orders(rows, cfg.max_gap_days), "id"), store, batch_id)
            land(new.select("id", "created_at", "ikey"), landing, batch_id)

    return _start(request_stream, handle, checkpoint, available_now, "order_alerts")


def order_alerts(spark: SparkSession, store: str) -> DataFrame:
    """All alerts raised so far."""
    if not RS.path_exists(spark, store):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(f"{ALERTS}, batch_id bigint").parquet(store).drop("batch_id")


# --- duplicate history ------------------------------------------------------------

def run_duplicate_history(request_stream: DataFrame, tables: Tables, store: str, landing: str, checkpoint: str,
                          first: dt.date, last: dt.date, cfg: ReportConfig = DEFAULT_CONFIG,
                          available_now: bool = True) -> StreamingQuery:
    """Keep ``store`` (report_date, id) equal to the duplicate history of all landed requests.

    ``tables`` supplies products and patches as they are; requests come from
    the stream.
    """
    spark = tables.spark

    def handle(batch: DataFrame, batch_id: int) -> None:
        land(batch, landing, batch_id)
        dates = affected_dates(batch, first, last, cfg)
        if not dates:
            return
        t = FrameTables(spark, {"requests": landed(spark, landing, "requests"), "products": tables.products,
                                "patches": tables.patches})
        rows = RP.Detection(t, dates, cfg).refined.select("report_date", "id")
        RS.write_dates(rows, store, dates, order_col="id")

    return _start(request_stream, handle, checkpoint, available_now, "duplicate_history")


def duplicate_history(spark: SparkSession, store: str) -> DataFrame:
    return RS.read_dates(spark, store, HISTORY_SCHEMA)


# --- daily reports ------------------------------------------------------------------

def run_daily_reports(request_stream: DataFrame, patch_stream: DataFrame, tables: Tables, store: str,
                      landing: str, checkpoint: str, first: dt.date, last: dt.date,
                      cfg: ReportConfig = DEFAULT_CONFIG, available_now: bool = True) -> StreamingQuery:
    """Keep the stored daily reports of [first, last] current as requests and patches arrive.

    Both streams are unioned into one query (so one writer owns the store);
    each micro-batch lands its rows and re-runs the dates covering its new
    requests and the requests its patches change.  The other tables come
    from ``tables`` as they are.
    """
    spark = tables.spark
    req_cols, patch_cols = SCHEMAS["requests"].fieldNames(), SCHEMAS["patches"].fieldNames()
    unified = request_stream.select(F.lit("request").alias("kind"), F.struct(*req_cols).alias("request")).unionByName(
        patch_stream.select(F.lit("patch").alias("kind"), F.struct(*patch_cols).alias("patch")),
        allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with stored_briefly(batch, "stream-batch") as fixed:
            rerun(fixed, batch_id)

    def rerun(fixed: DataFrame, batch_id: int) -> None:
        new_requests = fixed.where(F.col("kind") == "request").select("request.*")
        new_patches = fixed.where(F.col("kind") == "patch").select("patch.*")
        land(new_requests, f"{landing}/requests", batch_id)
        land(new_patches, f"{landing}/patches", batch_id)
        requests = landed(spark, f"{landing}/requests", "requests")
        touched = requests.join(new_patches.select(F.col("order_request_id").alias("id")).distinct(), "id",
                                "left_semi")
        dates = sorted(set(affected_dates(new_requests, first, last, cfg))
                       | set(affected_dates(touched, first, last, cfg)))
        if not dates:
            return
        frames = {name: tables.table(name) for name in SCHEMAS}
        frames["requests"] = requests
        frames["patches"] = landed(spark, f"{landing}/patches", "patches")
        RP.store_report_dates(FrameTables(spark, frames), store, dates, cfg)

    return _start(unified, handle, checkpoint, available_now, "daily_reports")


def daily_reports(spark: SparkSession, store: str) -> DataFrame:
    return RS.read_dates(spark, store, RP.DISPLAY_SCHEMA)
