"""Each query with reference SQL returns exactly the SQL's rows (sf0.01 and the odd-rows copy)."""

from __future__ import annotations

import os

import pytest

from ordecho import queries as Q
from ordecho.plans.reference_sql import reference_sql
from tests.compare import duck, duck_rows, spark_rows

SQL = reference_sql()


FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, connections, folder, name):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} folder")
    if folder not in connections:
        connections[folder] = duck(root)
    columns, got = spark_rows(getattr(Q, name)(spark, root))
    want = duck_rows(connections[folder], SQL[name], columns)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    assert got == want
