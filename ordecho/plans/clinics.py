"""Clinics over time and next to each other: open orders, shifts of the duplicate rate, shared patients."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordecho.functions.names import DOB, FIRST, LAST, is_named
from ordecho.operators.communities import communities
from ordecho.operators.segments import best_runs
from ordecho.operators.sequence import neighbours_in_group, running_total
from ordecho.operators.similarity import similar_sets
from ordecho.session import stored


def open_order_peaks(requests: DataFrame, lab_orders: DataFrame, kits: DataFrame, samples: DataFrame) -> DataFrame:
    """Per clinic, the most lab orders that waited for their first sample at one time, and when.

    An order opens when it is placed and closes when the first of its samples
    is received; orders without one, or with one that is not later, are left
    out.  An order counts once for every clinic whose requests it answers.
    """
    closed = (samples.where("received_at is not null").select(F.col("orderkit_id").alias("kit"), "received_at")
              .join(kits.select(F.col("id").alias("kit"), F.col("order_id").alias("id")), "kit")
              .groupBy("id").agg(F.min("received_at").alias("closed_at")))
    clinics = requests.where("clinic_id is not null").select(F.col("uuid").alias("order_request_uuid"), "clinic_id").distinct()
    spans = (lab_orders.select("id", "order_request_uuid", "created_at").join(closed, "id").where("closed_at > created_at")
             .join(clinics, "order_request_uuid").select("clinic_id", "created_at", "closed_at"))
    steps = spans.select("clinic_id", F.inline(F.array(
        F.struct(F.col("created_at").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("opened")),
        F.struct(F.col("closed_at").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("opened")))))
    changes = steps.groupBy("clinic_id", "at").agg(F.sum("step").alias("step"), F.sum("opened").alias("opened"))
    level = stored(running_total(changes, "clinic_id", "at", "step", "open"), "open-orders")
    earliest_of_highest = F.max(F.struct("open", (-F.unix_micros("at")).alias("earlier")))
    peaks = stored(level.groupBy("clinic_id").agg(F.sum("opened").alias("orders"), earliest_of_highest.alias("top")).select(
        "clinic_id", "orders", F.col("top.open").alias("peak_orders"), F.timestamp_micros(-F.col("top.earlier")).alias("peak_from")),
        "order-peaks")
    until = (level.join(peaks.select("clinic_id", "peak_from", "peak_orders"), "clinic_id")
             .where((F.col("at") > F.col("peak_from")) & (F.col("open") < F.col("peak_orders")))
             .groupBy("clinic_id").agg(F.min("at").alias("peak_until")))
    return peaks.join(until, "clinic_id").select("clinic_id", "orders", "peak_orders", "peak_from", "peak_until")


RUNS = ("clinic_id bigint, from_week date, to_week date, named_requests bigint, reported_requests bigint, "
        "duplicate_rate double")


def _rate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[tuple[int, dt.date, dt.date, int, int, float]] = []
        for clinic, weeks in zip(batch.column("clinic_id").to_pylist(), batch.column("weeks").to_pylist()):
            named, reported = (np.array([week[name] for week in weeks]) for name in ("named_requests", "reported_requests"))
            starts = best_runs(named, reported)
            for start, end in zip(starts, [*starts[1:], len(weeks)]):
                n, x = int(named[start:end].sum()), int(reported[start:end].sum())
                out.append((clinic, weeks[start]["week_start"], weeks[end - 1]["week_start"], n, x, x / n))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)],
                                             [field.split()[0] for field in RUNS.split(", ")])


def rate_changes(weekly: DataFrame) -> DataFrame:
    """Runs of weeks in which a clinic's duplicate rate stayed the same.

    ``weekly`` has a row per clinic and week (clinic_id, week_start,
    named_requests above 0 and reported_requests).  A clinic has few weeks,
    however many requests it has, so each is cut in one place.
    """
    weeks = weekly.groupBy("clinic_id").agg(F.array_sort(F.collect_list(
        F.struct("week_start", "named_requests", "reported_requests"))).alias("weeks"))
    return weeks.mapInArrow(_rate_runs, RUNS)


def clinic_patients(requests: DataFrame) -> DataFrame:
    """Named requests with a clinic and a birth date, and the patient behind each: names in lower case, and birth date.

    Placeholder patients have no birth date, and would link all clinics.
    """
    known = requests.where(is_named() & F.col("clinic_id").isNotNull() & F.col(DOB).isNotNull())
    return known.select("id", "clinic_id", "created_at", F.struct(
        F.lower(FIRST).alias("first"), F.lower(LAST).alias("last"), F.col(DOB).alias("dob")).alias("patient"))


def clinic_overlap(requests: DataFrame, min_percent: int = 1) -> DataFrame:
    """Pairs of clinics whose patients have a Jaccard similarity of at least ``min_percent`` per cent."""
    members = stored(clinic_patients(requests).select("clinic_id", "patient").distinct(), "clinic-patients")
    pairs = similar_sets(members, "clinic_id", "patient", min_percent)
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return pairs.select(F.col("a").alias("clinic_a"), F.col("b").alias("clinic_b"), F.col("size_a").alias("patients_a"),
                        F.col("size_b").alias("patients_b"), F.col("shared").alias("shared_patients"),
                        (F.col("shared") / union).alias("similarity"))


def clinic_communities(requests: DataFrame) -> DataFrame:
    """Groups of clinics between which patients move, with each clinic's moves and those inside its group.

    Two requests of a patient that follow each other at different clinics are a
    move between these.  A clinic without moves is a group of its own.
    """
    visits = stored(clinic_patients(requests).select(
        "clinic_id", "patient", "created_at", F.struct("id", "clinic_id").alias("visit")), "visits")
    before = F.col("prev.id.clinic_id")
    moves = stored(neighbours_in_group(visits, "patient", "created_at", "visit").where(before != F.col("clinic_id"))
                   .groupBy(F.least("clinic_id", before).alias("a"), F.greatest("clinic_id", before).alias("b"))
                   .agg(F.count("*").alias("weight")), "clinic-moves")
    homes = stored(communities(moves), "clinic-communities")
    ends = moves.unionByName(moves.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    counted = (ends.join(homes.select(F.col("node").alias("a"), "community"), "a")
               .join(homes.select(F.col("node").alias("b"), F.col("community").alias("other")), "b")
               .groupBy(F.col("a").alias("clinic_id"), "community").agg(
                   F.sum("weight").alias("moves"), F.sum(F.when(F.col("community") == F.col("other"), F.col("weight"))).alias("moves_within")))
    return visits.select("clinic_id").distinct().join(counted, "clinic_id", "left").select(
        "clinic_id", F.coalesce("community", "clinic_id").alias("community_id"),
        F.coalesce("moves", F.lit(0)).alias("moves"), F.coalesce("moves_within", F.lit(0)).alias("moves_within"))
