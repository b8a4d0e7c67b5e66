"""Every query with SQL restating it returns what the SQL states, on the regular and the odd tables."""

import os

import pytest

from tarmac.plans import analytics, demand, features, obt, open_data, places, quality, rowwise
from tarmac.plans.oracle import oracle_queries
from tarmac.streaming import jobs
from tests.compare import duck, rows_of, sql_rows
from tests.conftest import data_dir

MODULES = [analytics, demand, features, obt, open_data, places, rowwise, quality, jobs]
ORACLES = oracle_queries()


def query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_its_sql(spark, name, folder):
    d = data_dir(folder)
    df = query(name)(spark, d)
    cols, expected = sql_rows(duck(d), ORACLES[name])
    assert df.columns == cols
    assert rows_of(df) == expected
