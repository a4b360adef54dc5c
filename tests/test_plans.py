"""Check physical plans for properties that matter at scale, such as pruning and shuffles."""

import re

import pytest

from driftset.catalogue import Catalogue
from driftset.operators.objects import find_catalogue_problems
from driftset.queries import catalogue, classes, folder
from driftset.runtime import configured
from tests.support import explain_plan

REPORTS = [
    catalogue.lineage_rollup,
    catalogue.sampling_sites,
    catalogue.taxon_lineages,
    classes.class_lineages,
    classes.class_split_counts,
    classes.grouping_nesting_conflicts,
    classes.split_quotas,
    classes.unassigned_report,
    folder.orphan_images,
    folder.pending_images,
    folder.reconcile_counts,
]


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def find_table_scans(plan: str, table_name: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}." in line
    ]


@pytest.mark.parametrize("report", REPORTS)
def test_reports_push_down_filters_prune_columns_and_avoid_python_udfs(
    spark, data_dir, capsys, report
):
    plan = explain_plan(report(spark, str(data_dir / "sf0.001")), capsys)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert find_table_scans(plan, "catalogue_objects")
    for scan in find_table_scans(plan, "catalogue_objects"):
        assert "EqualTo(status,V)" in scan and "free:" not in scan


@pytest.mark.parametrize("query", [classes.apply_grouping, folder.image_manifest])
def test_class_assignment_avoids_shuffle(spark, data_dir, capsys, query):
    assert "partitioning" not in explain_plan(
        query(spark, str(data_dir / "sf0.001")), capsys
    )


def test_catalogue_validation_does_not_read_image_content(spark, data_dir, capsys):
    tables = Catalogue(spark, data_dir / "sf0.001")
    lookup_dfs = (
        tables[name] for name in ("project_samples", "taxonomy", "vault_files")
    )
    plan = explain_plan(
        find_catalogue_problems(tables.validated(), *lookup_dfs), capsys
    )
    (scan,) = find_table_scans(plan, "vault_files")
    assert scan.endswith("ReadSchema: struct<path:string>")


def test_images_are_not_shuffled_when_scan_has_enough_partitions(
    spark, data_dir, capsys
):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert "Exchange" not in explain_plan(
            Catalogue(spark, data_dir / "sf0.1").pictures(), capsys
        )
