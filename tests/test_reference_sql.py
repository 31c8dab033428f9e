"""Every query with reference SQL returns the same rows as that SQL (run in DuckDB)."""

import os

import pytest

from padrino.plans import sql as reference
from padrino.plans.catalog import CATALOG
from padrino.plans.compare import diff_multisets, duckdb_views, rows_of_duckdb, rows_of_spark

DATASETS = ["sf0.001", "odd"]
NAMES = reference.available()


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duckdb_views(os.path.join(data_root, d)) for d in DATASETS}


def test_every_reference_has_a_query():
    assert set(NAMES) <= set(CATALOG)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference(spark, data_root, connections, dataset, name):
    base = os.path.join(data_root, dataset)
    got = rows_of_spark(CATALOG[name](spark, base))
    want = rows_of_duckdb(connections[dataset], reference.reference_sql(name))
    assert diff_multisets(got, want) is None, diff_multisets(got, want)
