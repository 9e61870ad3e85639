"""Patient-name predicates and the identity key of duplicate detection."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

FIRST, LAST, DOB, PRODUCT = "patient_first_name", "patient_last_name", "patient_dob", "product_id"


def nonblank(col: str | Column) -> Column:
    """True when the value is neither NULL nor ''; blanks are not trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit("")) != ""


def is_named(first: str = FIRST, last: str = LAST) -> Column:
    """Both patient names are present (a single space counts as a name)."""
    return nonblank(first) & nonblank(last)


def identity_key(partition: str | Column = PRODUCT, first: str = FIRST, last: str = LAST,
                 dob: str = DOB) -> Column:
    """Identity of a patient and product as one struct column.

    Names are case-folded and otherwise kept as stored.  Struct equality and
    hashing treat NULL fields as equal, so requests with NULL birth dates (or a
    NULL partition key) match each other, in joins, grouping and windows alike.
    """
    part = F.col(partition) if isinstance(partition, str) else partition
    return F.struct(F.lower(F.col(first)).alias("first"), F.lower(F.col(last)).alias("last"),
                    F.col(dob).alias("dob"), part.alias("part"))


def initial(col: str | Column) -> Column:
    """First code point of a name, case kept; '' stays ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, 1)


def _plain(name: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", name)
                   if unicodedata.category(c)[0] != "M" and (not c.isspace() or "\x1c" <= c <= "\x1f"))


@arrow_udf(StringType())
def without_marks(names: pa.Array) -> pa.Array:
    """Names decomposed, without accents, other marks and white space.

    Spark has no function for the decomposition, so apply this to distinct names.
    """
    return pa.array([None if name is None else _plain(name) for name in names.to_pylist()], pa.string())
