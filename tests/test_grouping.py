import pytest

from driftset.operators import grouping
from driftset.sources.sheet import read_sheet, validate_export
from driftset.sources.versions import VersionedTable
from tests.support import collect_sorted, table

SHEET = [
    (1, " a\t", "A", "note"),
    (2, "a", "B"),
    (2, "a", "B"),
    (3, "b", "A"),
    (3, "B", "A"),
    (4, " NA ", ""),
    (5, "na", None),
    (5, None, "A"),
    (None, "total", None),
]


@pytest.fixture
def sheet(spark):
    return table(
        spark, "id bigint, level1 string, level2 string, `why.not` string", SHEET
    )


@pytest.fixture
def objects(spark):
    taxon_ids = [1, 1, 2, 3, 4, 5, 6, None]
    rows = [(objid, 10, txo_id) for objid, txo_id in enumerate(taxon_ids)]
    return table(spark, "objid bigint, project_id bigint, txo_id bigint", rows)


def test_validate_sheet_returns_one_status_per_id(sheet):
    assert collect_sorted(grouping.validate_sheet(sheet)) == [
        (1, "a", "A", 1, "ok"),
        (2, "a", "B", 2, "repeated"),
        (3, None, "A", 2, "conflict"),
        (4, None, None, 1, "ok"),
        (5, "na", "A", 2, "repeated"),
    ]


def test_sheet_problems_reports_null_ids_and_conflicts(sheet):
    assert collect_sorted(
        grouping.sheet_problems(sheet), "id", "level1", "problem"
    ) == [
        (None, "total", "no_id"),
        (3, "B", "conflict"),
        (3, "b", "conflict"),
    ]


def test_require_unique_ids_rejects_duplicates(sheet):
    with pytest.raises(ValueError, match="repeats 3 ids"):
        grouping.require_unique_ids(sheet)
    grouping.require_unique_ids(sheet.filter("id is null or id in (1, 4)"))


def test_grouping_does_not_drop_or_duplicate_objects(objects, sheet):
    grouped_df = grouping.apply_grouping(objects, sheet)
    assert [row[1] for row in collect_sorted(grouped_df, "objid", "level1")] == [
        *("a", "a", "a", None, None, "na", None, None)
    ]
    assigned_df = grouping.assign_classes(objects, sheet, "level2")
    assert dict(collect_sorted(assigned_df, "objid", "taxon")) == {
        0: "A",
        1: "A",
        2: "B",
        3: "A",
        5: "A",
    }


def test_level0_assigns_original_names_as_classes(spark, objects):
    inventory = table(spark, "id bigint, level0 string", [(1, "Oithona")])
    assigned_df = grouping.assign_classes(objects, inventory, "level0")
    assert collect_sorted(assigned_df, "objid", "taxon") == [
        (0, "Oithona"),
        (1, "Oithona"),
    ]
    assert grouping.sheet_problems(inventory).isEmpty()


@pytest.mark.parametrize("level", ["level3", "id", "Level1"])
def test_rejects_unknown_level(objects, sheet, level):
    with pytest.raises(ValueError, match="unknown grouping level"):
        grouping.assign_classes(objects, sheet, level)


def test_unassigned_report_counts_each_dropped_object_under_one_reason(objects, sheet):
    assert collect_sorted(grouping.unassigned_report(objects, sheet)) == [
        (10, "level1", 8, 4, 2, 1, 1),
        (10, "level2", 8, 5, 2, 1, 0),
    ]


def test_class_with_multiple_parents_is_nesting_conflict(objects, sheet):
    assert collect_sorted(grouping.find_nesting_conflicts(objects, sheet)) == [
        ("level1", "a", "A", 2),
        ("level1", "a", "B", 1),
    ]
    assert (
        grouping.find_nesting_conflicts(objects, sheet.drop("level2")).collect() == []
    )


def test_refresh_preserves_curated_columns_and_duplicate_rows(spark, sheet):
    inventory = [("/x", 1, "x", 5), ("/y", 2, "y", 6), ("/new", 9, "new", 7)]
    schema = "lineage string, id bigint, level0 string, n0 bigint"
    assert collect_sorted(
        grouping.refresh_grouping(table(spark, schema, inventory), sheet)
    ) == [
        ("/new", 9, "new", 7, None, None, None),
        ("/x", 1, "x", 5, "a", "A", "note"),
        *[("/y", 2, "y", 6, "a", "B", None)] * 2,
    ]


def test_read_sheet_resolves_columns_from_header(spark, folder):
    csv_text = (
        'level1,id,note\r\n 007 ,12200000000,"two\nlines, ""quoted"""\r\n,total,\r\n'
    )
    folder.write("sheet.csv", csv_text.encode("utf-8-sig"))
    with pytest.raises(ValueError, match="should have"):
        read_sheet(spark, folder / "sheet.csv")
    assert collect_sorted(
        read_sheet(spark, folder / "sheet.csv", None), "id", "level1", "note"
    ) == [
        (None, None, None),
        (12_200_000_000, " 007 ", 'two\nlines, "quoted"'),
    ]


def test_validate_export_quarantines_invalid_rows(spark, folder):
    lines = [
        "id,lineage,level0,n0,level1,level2,level3,note",
        "1,,,,a ,,,",
        ",,total,9,,,,",
    ]
    folder.write("sheet.csv", "\n".join(lines).encode())
    validation_df = validate_export(spark, folder / "sheet.csv", folder / "bad.tsv")
    assert collect_sorted(validation_df) == [(1, "a", None, None, 1, "ok")]
    assert collect_sorted(VersionedTable(spark, folder / "bad.tsv").read(), "n0") == [
        (9,)
    ]


def test_read_sheet_rejects_missing_id_column(spark, folder):
    folder.write("sheet.csv", b"taxon,level1\n1,a\n")
    with pytest.raises(ValueError, match="needs an id"):
        read_sheet(spark, folder / "sheet.csv", None)


def test_read_sheet_rejects_duplicate_ids_in_strict_mode(spark, folder):
    folder.write("sheet.tsv", b"id\tlevel1\n1\ta\n1\ta\n")
    assert read_sheet(spark, folder / "sheet.tsv", "id int, level1 string").count() == 2
    with pytest.raises(ValueError, match="repeats 1 ids"):
        read_sheet(spark, folder / "sheet.tsv", "id int, level1 string", strict=True)
