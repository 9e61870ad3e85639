"""Patients behind slightly different spellings of names and birth dates.

Requests are first reduced to distinct identities, so a placeholder patient is
one row however many requests it has.  Identities that are close become edges
of a graph, found with equality joins only, and a patient is a connected part
of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordecho.functions.names import DOB, FIRST, LAST, without_marks
from ordecho.operators.components import connected_components
from ordecho.plans.identity import named_requests
from ordecho.session import stored


def _next_day_links(people: DataFrame) -> DataFrame:
    """Equal names, birth dates one day apart."""
    later = people.select("first", "last", F.date_sub("dob", 1).alias("dob"), F.col("node").alias("b"))
    return people.join(later, ["first", "last", "dob"]).select(F.col("node").alias("a"), "b")


def _typing_slip_links(people: DataFrame, same: str, varied: str) -> DataFrame:
    """Equal birth dates and ``same`` names, ``varied`` names one inserted, deleted or replaced character apart.

    Names that are equal around one left-out place differ by a replacement
    there; all of them are linked to the first.  A name that equals another
    with a character left out differs from it by a deletion.
    """
    rows = people.where("dob is not null").select("node", "dob", F.col(same).alias("same"), F.col(varied).alias("name"))
    name, place = F.col("name"), F.col("place")
    gaps = (rows.where(F.length("name") > 0)
            .withColumn("place", F.explode(F.sequence(F.lit(1), F.length("name"))))
            .select("node", "dob", "same", name.substr(F.lit(1), place - 1).alias("before"),
                    name.substr(place + 1, F.length("name")).alias("after")))
    alike = Window.partitionBy("dob", "same", "before", "after")
    replaced = gaps.select(F.col("node").alias("a"), F.min("node").over(alike).alias("b")).where("a != b")
    shorter = rows.select("dob", "same", "name", F.col("node").alias("b"))
    deleted = (gaps.select("dob", "same", F.concat("before", "after").alias("name"), F.col("node").alias("a"))
               .join(shorter, ["dob", "same", "name"]).select("a", "b"))
    return replaced.unionByName(deleted)


def resolve_patients(requests: DataFrame) -> DataFrame:
    """(id, patient_id, patient_requests, identities) for every named request.

    Names are compared without case, marks and white space.  A patient is
    named after its lowest request id; ``identities`` counts its distinct
    lower-cased names and birth dates as stored.
    """
    named = named_requests(requests).select("id", F.struct(
        F.lower(FIRST).alias("first"), F.lower(LAST).alias("last"), F.col(DOB).alias("dob")).alias("identity"))
    identities = named.groupBy("identity").agg(F.min("id").alias("node"), F.count("*").alias("requests"))
    folded = stored(identities.withColumn("person", F.struct(
        without_marks("identity.first").alias("first"), without_marks("identity.last").alias("last"),
        F.col("identity.dob").alias("dob"))), "identities")
    nodes = stored(folded.groupBy("person").agg(F.min("node").alias("node")), "people")
    people = nodes.select("person.*", "node")
    groups = connected_components(_next_day_links(people).unionByName(_typing_slip_links(people, "first", "last"))
                                  .unionByName(_typing_slip_links(people, "last", "first")))
    patients = nodes.join(groups, "node", "left").select("person", F.coalesce("component", "node").alias("patient_id"))
    members = stored(folded.select("identity", "requests", "person").join(patients, "person").drop("person"), "patient-identities")
    sizes = members.groupBy("patient_id").agg(F.sum("requests").alias("patient_requests"), F.count("*").alias("identities"))
    known = stored(members.drop("requests").join(sizes, "patient_id"), "patients")
    return named.join(known, "identity").select("id", "patient_id", "patient_requests", "identities")
