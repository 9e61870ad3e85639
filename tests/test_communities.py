"""Communities of a sparse graph without clear groups, where single moves go on for long."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from ordecho.operators import communities as CO
from tests.test_analyses import modularity


def test_few_rounds_reach_a_division_that_nothing_improves(spark, monkeypatch):
    rng, links = random.Random(3), Counter()
    while len(links) < 500:
        links[tuple(sorted(rng.sample(range(120), 2)))] += 1
    tables, stored = [], CO.stored
    monkeypatch.setattr(CO, "stored", lambda df, purpose: tables.append(purpose) or stored(df, purpose))
    found = CO.communities(spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "a bigint, b bigint, weight bigint"))
    home = {row.node: row.community for row in found.collect()}
    assert len(tables) < 40
    assert set(home) == {node for pair in links for node in pair}
    best = modularity(links, home) + 1e-9
    for node in home:
        assert all(modularity(links, home | {node: to}) <= best for to in {*home.values(), -1})
    for a, b in itertools.combinations(set(home.values()), 2):
        assert modularity(links, {c: b if h == a else h for c, h in home.items()}) <= best
