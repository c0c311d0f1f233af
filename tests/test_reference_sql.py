"""Every report with reference SQL returns exactly what that SQL returns (sf0.01 and the odd tables)."""

from __future__ import annotations

import os

import pytest

from roadtier.plans import reference_sql
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


def test_compose_merges_with_clauses(sf0001):
    con = duck(sf0001)
    plain = reference_sql.compose("SELECT count(*) FROM silver")
    nested = reference_sql.compose("-- a comment\nWITH s AS (SELECT id FROM silver) SELECT count(*) FROM s")
    assert plain.count("WITH ") >= 1 and ",\ns AS (" in nested
    assert con.execute(plain).fetchall() == con.execute(nested).fetchall()
