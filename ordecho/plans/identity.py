"""Whole-history views of patient identities: previous request, re-order
chains, gap distributions and group sizes.

These read every named request, so one identity (a placeholder patient, say)
may hold a large share of all rows.  Sequences are computed with
:func:`ordecho.operators.sequence.neighbours_in_group`, which splits every
identity into hour buckets and brings sizes back by (identity, hour), so no
task ever holds a whole identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordecho.config import DEFAULT_CONFIG, ReportConfig
from ordecho.functions.names import identity_key, is_named
from ordecho.functions.timefn import elapsed_days, rounded_gap_days
from ordecho.operators.sequence import join_group_totals, neighbours_in_group, running_last_marked


def named_requests(requests: DataFrame) -> DataFrame:
    """Requests whose first and last names are both non-NULL and not ''."""
    return requests.where(is_named())


def previous_request(requests: DataFrame, with_index: bool = False) -> DataFrame:
    """Every named request with the previous request of its identity over all time.

    Columns: id, ikey, product_id, created_at, identity_size, prev_id,
    prev_created_at, gap_days (rounded half up; NULL for an identity's first
    request), gap_exact_days (unrounded) and, with ``with_index``, seq_index.
    """
    base = named_requests(requests).select("id", "product_id", "created_at", identity_key().alias("ikey"))
    seq = neighbours_in_group(base, "ikey", "created_at", "id", index=with_index, size="identity_size")
    return seq.select(
        "id", "ikey", "product_id", "created_at", "identity_size",
        F.col("prev.id").alias("prev_id"), F.col("prev.ts").alias("prev_created_at"),
        rounded_gap_days(F.col("created_at"), F.col("prev.ts")).alias("gap_days"),
        elapsed_days(F.col("created_at"), F.col("prev.ts")).alias("gap_exact_days"),
        *(["seq_index"] if with_index else []))


def request_chains(requests: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Split each identity's requests into chains with gaps of at most ``max_gap_days``.

    A request starts a chain when it is its identity's first or its rounded
    gap exceeds the limit.  The chain of every row is the latest chain start
    at or before it, found with a running maximum split by hour buckets.
    """
    prev = previous_request(requests, with_index=True)
    starts = F.col("prev_id").isNull() | (F.col("gap_days") > cfg.max_gap_days)
    start_point = F.struct(F.col("seq_index").alias("idx"), F.col("id").alias("id"),
                           F.col("created_at").alias("ts"))
    marked = running_last_marked(prev, "ikey", "created_at", "id", starts, start_point, "_start")
    rows = marked.select("id", "ikey", "created_at", F.col("_start.id").alias("chain_id"),
                         (F.col("seq_index") - F.col("_start.idx") + 1).alias("chain_position"),
                         F.col("_start.ts").alias("chain_start"))
    rows = join_group_totals(rows, ["ikey", "chain_id"], "created_at",
                             {"chain_size": (F.count(F.lit(1)), F.sum), "chain_end": (F.max("created_at"), F.max)})
    return rows.select(
        "id", "chain_id", F.col("chain_position").cast("bigint").alias("chain_position"), "chain_size",
        "chain_start", "chain_end")


def gap_distribution(previous: DataFrame) -> DataFrame:
    """Re-orders per (product, rounded gap in days)."""
    return (previous.where(F.col("gap_days").isNotNull())
            .groupBy("product_id", "gap_days").agg(F.count(F.lit(1)).alias("reorders")))


def gap_quantiles(previous: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of the unrounded gap per product.

    ``percentile_approx`` keeps a mergeable sketch per task, so a product
    with a huge share of the rows is still reduced map-side; the rank error
    is at most 1/``accuracy`` of the row count.
    """
    q = F.percentile_approx("gap_exact_days", [0.5, 0.9, 0.99], accuracy)
    return (previous.where(F.col("prev_id").isNotNull())
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("reorders"), q.alias("_q"))
            .select("product_id", "reorders", F.col("_q")[0].alias("p50_days"),
                    F.col("_q")[1].alias("p90_days"), F.col("_q")[2].alias("p99_days")))


def reorder_survival(requests: DataFrame) -> DataFrame:
    """Per product, the estimated share of identities without a re-order after n days (Kaplan-Meier).

    An identity is followed from its first request to its second, or to the
    newest request of the table, where it is censored.
    """
    newest = requests.agg(F.max("created_at")).first()[0]
    rows = previous_request(requests, with_index=True)
    once = F.col("identity_size") == 1
    followed = rows.where(once | (F.col("seq_index") == 2)).select(
        "product_id", once.alias("once"),
        F.when(once, rounded_gap_days(F.lit(newest), F.col("created_at"))).otherwise(F.col("gap_days")).alias("days"))
    per_day = followed.groupBy("product_id", "days").agg(
        F.count_if(~F.col("once")).alias("reorders"), F.count_if("once").alias("censored"))
    later = Window.partitionBy("product_id").orderBy(F.desc("days"))
    earlier = Window.partitionBy("product_id").orderBy("days")
    return (per_day.withColumn("at_risk", F.sum(F.col("reorders") + F.col("censored")).over(later))
            .withColumn("survival", F.product(1 - F.col("reorders") / F.col("at_risk")).over(earlier))
            .select("product_id", "days", "at_risk", "reorders", "censored", "survival"))


def group_sizes(requests: DataFrame) -> DataFrame:
    """Size, time span and distinct clinics of every identity group."""
    base = named_requests(requests).select("clinic_id", "created_at", identity_key().alias("ikey"))
    return base.groupBy("ikey").agg(
        F.count(F.lit(1)).alias("requests"), F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"), F.count_distinct("clinic_id").alias("clinics")).select(
        F.col("ikey.first").alias("first_name_key"), F.col("ikey.last").alias("last_name_key"),
        F.col("ikey.dob").alias("patient_dob"), F.col("ikey.part").alias("product_id"),
        "requests", "first_created_at", "last_created_at", "clinics")


LOOSE_COLLATION = "UNICODE_CI_AI"


def loose_name(col: str):
    """A name compared without surrounding blanks, case or accents (ICU collation)."""
    return F.collate(F.trim(F.col(col)), LOOSE_COLLATION)


def normalized_identity_groups(requests: DataFrame) -> DataFrame:
    """Identities that only match once blanks, case and accents are ignored.

    Named requests are grouped by (loose first name, loose last name, birth
    date, product), where a loose name is trimmed and compared with the
    case- and accent-insensitive Unicode collation, so NFC and NFD spellings,
    'Ann ' and 'ANN' fall together.  Groups holding more than one exact
    identity key are the re-orders the exact key misses.  One row per such
    group: a representative first and last name (the smallest trimmed,
    lower-cased spelling), birth date, product, exact_keys, requests and the
    time span.  All aggregates are partial, so a hot group never sits in one
    task.
    """
    base = named_requests(requests).select(
        "created_at", identity_key().alias("ikey"),
        F.struct(loose_name("patient_first_name").alias("first"), loose_name("patient_last_name").alias("last"),
                 F.col("patient_dob").alias("dob"), F.col("product_id").alias("part")).alias("nkey"),
        F.lower(F.trim("patient_first_name")).alias("_first"), F.lower(F.trim("patient_last_name")).alias("_last"))
    return (base.groupBy("nkey").agg(
                F.min("_first").alias("first_name"), F.min("_last").alias("last_name"),
                F.count_distinct("ikey").alias("exact_keys"), F.count(F.lit(1)).alias("requests"),
                F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at"))
            .where(F.col("exact_keys") > 1)
            .select("first_name", "last_name", F.col("nkey.dob").alias("patient_dob"),
                    F.col("nkey.part").alias("product_id"), "exact_keys", "requests", "first_created_at",
                    "last_created_at"))
