"""What goes with duplicate requests: rates for every combination of a request's attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordecho.plans import changelog as CL
from ordecho.plans import enrichment as EN
from ordecho.session import stored
from ordecho.sources.tables import Tables

ATTRIBUTES = ["product_id", "order_flow", "vendors", "author_email"]


def with_attributes(named: DataFrame, t: Tables) -> DataFrame:
    """Add the clinic's record vendors and the first patch author's email; a blank order flow becomes NULL.

    ``named`` has id, clinic_id, product_id and order_flow.  Only the change
    log of these requests is aggregated.
    """
    ids = named.select(F.col("id").alias("order_request_id"))
    authors = CL.first_patch_author(t.patches.join(ids, "order_request_id", "left_semi"), t.users).select(
        F.col("order_request_id").alias("id"), F.col("email").alias("author_email"))
    vendors = EN.clinic_vendors(None, t.clinic_emr_settings, t.emr_vendors)
    return (named.join(authors, "id", "left").join(vendors, "clinic_id", "left")
            .withColumn("order_flow", F.nullif("order_flow", F.lit(""))))


def rates_by_attributes(requests: DataFrame, attributes: list[str], reported: str) -> DataFrame:
    """Duplicate rate and lift of every combination of values, for every subset of ``attributes``.

    ``reported`` is not NULL for reported requests.  The column ``attributes``
    names the subset; NULL is a value like any other, and columns outside the
    subset are NULL.  Requests are counted per full combination first, so the
    subsets multiply combinations and not requests.  Without requests there
    are no rows.
    """
    full = stored(requests.groupBy(*attributes).agg(F.count("*").alias("named"), F.count(reported).alias("reported")),
                  "attribute-counts")
    rate = F.sum("reported").cast("double") / F.sum("named")
    overall = full.agg(F.sum("reported").cast("double") / F.nullif(F.sum("named"), F.lit(0))).scalar()
    inside = F.concat_ws(",", *(F.when(F.grouping(name) == 0, F.lit(name)) for name in attributes))
    return full.cube(*attributes).agg(
        inside.alias("attributes"), F.sum("named").alias("named_requests"), F.sum("reported").alias("reported_requests"),
        rate.alias("duplicate_rate")).select(
        "attributes", *attributes, "named_requests", "reported_requests", "duplicate_rate",
        (F.col("duplicate_rate") / F.nullif(overall, F.lit(0.0))).alias("lift"))
