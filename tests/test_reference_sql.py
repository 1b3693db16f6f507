"""Each query with reference SQL returns the same rows as that SQL over the same tables.

The queries run on the sf0.01 tables and on the small ``odd`` table set, which
has nulls, repeated rows and repeated keys.
"""

import os

import pytest

from compare import assert_same
from conftest import data_dir
from starforge import jobs
from starforge.plans import sql as reference_sql

SETS = [s for s in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_dir(), s))]


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", reference_sql.available())
def test_matches_reference_sql(spark, name, table_set):
    folder = os.path.join(data_dir(), table_set)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, folder, reference_sql.load(name))
