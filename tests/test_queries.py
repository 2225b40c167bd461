"""Tests that compare queries with their reference SQL on realistic, adversarial and empty data."""

import pytest

from orderstrata.queries import discover_queries, read_reference_sql
from tests.builders import AdversarialDataGenerator, write_snapshot
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if read_reference_sql(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def data_dirs(data_root, tmp_path_factory):
    return {
        "realistic": str(data_root / "sf0.01"),
        "hostile": AdversarialDataGenerator(seed=1).snapshot(
            tmp_path_factory.mktemp("hostile")
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.mark.parametrize("tables", ["realistic", "hostile", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dirs, with_settings, name, tables):
    if tables == "hostile":
        # Disable auto-broadcast so joins must shuffle and handle hot keys, as on large data.
        with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    query, data_dir = QUERIES[name], data_dirs[tables]
    assert_matches_sql(query(spark, data_dir), read_reference_sql(query), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_has_stable_schema(spark, data_dirs, name):
    adversarial_result, empty_input_result = (
        QUERIES[name](spark, data_dirs[dataset]) for dataset in ("hostile", "empty")
    )
    assert adversarial_result.dtypes == empty_input_result.dtypes
    assert len(adversarial_result.collect()) >= max(
        1, len(empty_input_result.collect())
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
