"""Every query with reference SQL returns the same rows as that SQL, on clean and dirty data."""

from __future__ import annotations

import pytest

from stockledger.plans import io, movements, planning, reports, star, streams
from stockledger.plans.sql import reference_sql
from tests.compare import same_rows
from tests.conftest import duck

MODULES = (reports, movements, planning, star, io, streams)


def query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


NAMES = sorted(reference_sql())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dirs, name, scale):
    data_dir = data_dirs[scale]
    result = query(name)(spark, data_dir)
    expected = duck(data_dir).sql(reference_sql()[name])
    ok, why = same_rows(result, expected)
    assert ok, f"{name} at {scale}: {why}"
