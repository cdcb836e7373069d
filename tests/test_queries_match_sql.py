"""Tests that queries match their DuckDB reference SQL on typical, edge-case and empty datasets."""

import getpass
import inspect

import pytest

from rollbook.queries.catalog import QUERIES
from tests.helpers import assert_matches_sql, collect_values

REFERENCE_SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.mark.parametrize("name", [name for name in QUERIES if REFERENCE_SQL[name]])
def test_query_matches_reference_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    if "execution_by" in result.columns:
        assert set(collect_values(result, "execution_by")) == {getpass.getuser()}
    rows_compared = assert_matches_sql(
        result.drop("execution_by"), REFERENCE_SQL[name], data_dir
    )
    assert rows_compared or not data_dir.endswith(
        "sf0.01"
    ), "Typical data has something for every query to find"
