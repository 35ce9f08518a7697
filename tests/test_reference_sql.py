"""Every batch query equals its reference SQL on the sf0.01 tables and on the
small table copy with nulls, repeats and repeated keys."""

import os

import pytest

from streamlens.plans.catalog import QUERIES
from streamlens.plans.reference_sql import available, reference_sql
from tests.compare import assert_same
from tests.conftest import TABLES, data_root

NAMES = [n for n in available() if n in QUERIES]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, scale):
    data_dir = os.path.join(data_root(), scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    df = QUERIES[name](spark, data_dir)
    rows = assert_same(df, reference_sql(name), data_dir, TABLES)
    assert rows > 0
