"""How sure it is that two requests belong to one patient, learnt without labels.

Every two requests are compared on four details.  No pair is ever formed: the
pairs that agree on given details at least are counted from the sizes of the
groups with equal details, and differences of these counts give the pairs that
agree on exactly those.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordecho.functions.names import DOB, FIRST, LAST, is_named, without_marks
from ordecho.session import stored

DETAILS = ("first_name", "last_name", "birth_date", "clinic")


def agreement_counts(requests: DataFrame) -> dict[tuple[bool, ...], int]:
    """Number of unordered pairs of requests per combination of agreeing DETAILS.

    Requests without a name or birth date are left out.  Names are compared
    without case, marks and white space; a null clinic agrees with nothing.
    """
    spelled = requests.where(is_named() & F.col(DOB).isNotNull()).groupBy(
        F.lower(FIRST).alias("first"), F.lower(LAST).alias("last"), F.col(DOB).alias("birth_date"),
        F.col("clinic_id").alias("clinic")).agg(F.count("*").alias("n"))
    alike = stored(spelled.withColumns({"first_name": without_marks("first"), "last_name": without_marks("last")})
                   .groupBy(*DETAILS).agg(F.sum("n").alias("n")), "patient-details")
    subsets = [chosen for size in range(5) for chosen in combinations(DETAILS, size)]
    n = F.col("n").cast("decimal(20,0)")
    at_least = {}
    groups = alike.groupingSets([[F.col(c) for c in chosen] for chosen in subsets], *DETAILS).agg(
        F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    # A detail's bit is set where it is not grouped by; there it is null as well.
    known = (F.col("left_out").bitwiseAND(1) == 1) | F.col("clinic").isNotNull()
    for row in groups.where(known).groupBy("left_out").agg(F.sum(n * (n - 1) / 2).alias("pairs")).collect():
        at_least[tuple(not row["left_out"] >> bit & 1 for bit in (3, 2, 1, 0))] = int(row["pairs"])
    exact: dict[tuple[bool, ...], int] = {}
    for agreed in sorted(at_least, key=sum, reverse=True):
        wider = (pairs for other, pairs in exact.items() if all(o or not a for a, o in zip(agreed, other)))
        exact[agreed] = at_least[agreed] - sum(wider)
    return {agreed: pairs for agreed, pairs in exact.items() if pairs}


def match_probabilities(counts: dict[tuple[bool, ...], int], start: float = 0.001, agree: float = 0.9,
                        tolerance: float = 1e-12, max_steps: int = 1_000_000) -> dict[tuple[bool, ...], float]:
    """Chance that a pair is one patient, per combination of agreements, by expectation-maximisation.

    A pair is one patient with probability ``start`` at first; each detail then
    agrees with probability ``agree``, and else as often as in all pairs.  The
    steps end when no chance moves by more than ``tolerance``.
    """
    if not counts:
        return {}
    flags = np.array(list(counts), bool)
    weight = np.array(list(counts.values()), float)
    weight /= weight.sum()
    p, same, other = start, np.full(flags.shape[1], agree), weight @ flags
    chance = np.full(len(weight), -1.0)
    for _ in range(max_steps):
        one = p * np.where(flags, same, 1 - same).prod(axis=1)
        two = (1 - p) * np.where(flags, other, 1 - other).prod(axis=1)
        before, chance = chance, one / np.maximum(one + two, np.finfo(float).tiny)
        if np.abs(chance - before).max() <= tolerance:
            break
        matched = weight * chance
        p = matched.sum()
        if 0 < p:
            same = matched @ flags / p
        if p < 1:
            other = (weight - matched) @ flags / (1 - p)
    return dict(zip(counts, chance.tolist()))


def match_weights(requests: DataFrame) -> DataFrame:
    """One row per combination of agreeing details: its pairs of requests and the chance that they are one patient."""
    counts = agreement_counts(requests)
    chances = match_probabilities(counts)
    names = ", ".join(f"{detail}_agrees boolean" for detail in DETAILS)
    return requests.sparkSession.createDataFrame(
        [(*agreed, pairs, chances[agreed]) for agreed, pairs in counts.items()], f"{names}, pairs bigint, match_probability double")
