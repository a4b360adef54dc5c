"""Run every query on each kind of catalogue and compare it with its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from driftset.operators.joins import BROADCAST_BYTES_KEY
from driftset.queries import all_queries
from driftset.queries.sql import duckdb_statements
from tests.hostile_catalogue import generate_edge_case_tables
from tests.support import assert_matches_sql, make_catalogue

QUERIES, SQL = all_queries(), duckdb_statements()
CASES = [(dataset, name) for dataset in ("sf0.001", "odd") for name in SQL]
CASES += [(dataset, name) for dataset in ("hostile", "empty") for name in QUERIES]
# Square roots amplify floating-point error in values that are theoretically zero.
ABS_TOLERANCES = {"ellipse_features": 1e-6, "class_shape_profile": 1e-6}


def check(spark, folder, name):
    if not folder.is_dir():
        pytest.skip(f"there is no {folder.name} copy of the tables")
    result_df = QUERIES[name](spark, str(folder))
    if name in SQL:
        assert_matches_sql(
            result_df, folder, SQL[name], ABS_TOLERANCES.get(name, 1e-12)
        )
    else:
        result_df.collect()


def without_broadcasts(spark):
    """Return a new session with broadcast joins disabled, to plan as if every table were large."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, tmp_path_factory):
    """Run the selected cases concurrently, since queries on tables this small are latency-bound."""
    edge_case_dir = tmp_path_factory.mktemp("hostile")
    empty_dir = tmp_path_factory.mktemp("empty")
    make_catalogue(spark, edge_case_dir, **generate_edge_case_tables(seed=1))
    make_catalogue(spark, empty_dir)
    synthetic_datasets = {
        "hostile": (without_broadcasts(spark), edge_case_dir),
        "empty": (spark, empty_dir),
    }

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (dataset, name): pool.submit(
            check, *synthetic_datasets.get(dataset, (spark, data_dir / dataset)), name
        )
        for dataset, name in (item.callspec.params["case"] for item in selected_items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(outcomes, case):
    outcomes[case].result()
