"""Every query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import os

import pytest

from coursepulse.plans import clickstream, clickstream_sql, models, models_sql, streams, streams_sql, text, text_sql
from tests.duckdb_rows import duck, duck_rows, spark_rows

PAIRS = [(clickstream, clickstream_sql), (text, text_sql), (streams, streams_sql), (models, models_sql)]
CASES = [
    (name[: -len("_SQL")].lower(), module, sql_module)
    for module, sql_module in PAIRS
    for name in dir(sql_module)
    if name.endswith("_SQL") and not name.startswith("_")
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("name, module, sql_module", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, module, sql_module):
    path, con = tables
    got = spark_rows(getattr(module, name)(spark, path))
    want = duck_rows(con, getattr(sql_module, name.upper() + "_SQL"))
    assert sum(got.values()) == sum(want.values())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
