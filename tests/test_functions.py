from pyspark.sql.functions import expr

from driftset.functions import cells, lineage, paths
from tests.support import table


def evaluate(spark, column, cases: dict) -> dict:
    df = table(spark, "x string", [(text,) for text in cases])
    return dict(df.select("x", column).collect())


def test_number_parses_only_finite_decimals(spark):
    valid_cases = {
        "7": 7.0,
        " -7.5 ": -7.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1.2E+2": 120.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "NA",
        "nan",
        "inf",
        "Infinity",
        "12,5",
        "1d",
        "0x1p3",
        "1e999",
        ".",
    ]
    invalid_inputs += ["1e", "\t1", "1\n", "1 2", "١"]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, cells.number("x"), cases) == cases


def test_clean_cell_trims_only_spaces_and_tabs(spark):
    cases = {
        "\t a  b ": "a  b",
        " NA\t": None,
        "na": "na",
        " ": None,
        None: None,
        "a\n": "a\n",
    }
    assert evaluate(spark, expr(cells.clean_cell_sql("x")), cases) == cases


def test_sql_literal_escapes_special_characters(spark):
    for name in [
        "it's",
        "a\\b",
        "a`b.c",
        "${spark.app.name}",
        "50% µm",
        'say "x"',
        "two\nlines",
    ]:
        df = spark.range(1).selectExpr(cells.literal(name))
        assert df.first()[0] == name


def test_file_extension_is_alphanumeric_suffix_after_last_dot(spark):
    cases = {
        "a.v2.PNG": "PNG",
        "a.png~": "",
        "a": "",
        "a.b/c": "",
        "a.png\n": "",
        "a.é": "",
    }
    cases[None] = None
    assert evaluate(spark, paths.file_extension("x"), cases) == cases


def test_class_folder_escapes_names_to_unique_path_segments(spark):
    cases = {
        "a/b": "a%2Fb",
        "a%2Fb": "a%252Fb",
        "..": "%2E%2E",
        ".": "%2E",
        "sp. <é": "sp. <é",
    }
    assert evaluate(spark, paths.class_folder("x"), cases) == cases


def test_detects_unsafe_relative_paths(spark):
    cases = dict.fromkeys(["a/b", "...", "a/..b", ".a"], True)
    cases |= dict.fromkeys(
        ["", "/a", "a/", "a//b", "../a", "a/./b", "a/..", "a\0"], False
    )
    assert evaluate(spark, paths.is_safe_relative_path("x"), cases) == cases


def test_taxon_leaf_splits_on_first_delimiter_and_subpath_on_last(spark):
    leaves = {"a<b<c": "a", "a": "a"}
    subpaths = {"a<b<c": "c/a<b", "a": "a", "$1<\\": "\\/$1"}
    assert evaluate(spark, lineage.taxon_leaf("x"), leaves) == leaves
    assert evaluate(spark, lineage.taxon_subpath("x"), subpaths) == subpaths


def test_lineage_prefixes_and_parents_respect_path_segments(spark):
    prefixes = {"/a/bc": ["/a", "/a/bc"], "/": [], None: None}
    parents = {"/a/b/c": "/a/b", "/a": "/", "/": "/"}
    assert evaluate(spark, lineage.lineage_prefixes("x"), prefixes) == prefixes
    assert evaluate(spark, lineage.path_parent("x"), parents) == parents
