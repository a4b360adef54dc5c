"""Test query side outputs and approximate aggregates that have no exact SQL equivalent."""

import csv
import gzip
import hashlib
import json
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from driftset import runtime
from driftset.queries import catalogue, classes, features, images, models
from driftset.queries.sql import with_shared_ctes
from driftset.sources.versions import VersionedTable, Versions
from tests import by_hand
from tests.small_catalogue import OBJECTS, small_catalogue
from tests.support import assert_same_rows, make_catalogue, collect_sorted, run_sql


@pytest.fixture
def run(spark, data_dir, monkeypatch):
    """Provide a function that runs a query and returns its result and scratch output folder."""

    def run_query(module, name, tables_dir=data_dir / "sf0.01"):
        folder = runtime.run_folder(spark, "query")
        monkeypatch.setattr(module, "run_folder", lambda *_: folder)
        return getattr(module, name)(spark, str(tables_dir)), folder

    return run_query


def read_stored_rows(spark, folder, name) -> list[tuple]:
    return collect_sorted(VersionedTable(spark, folder / name).read())


def query_exact_values(data_dir, sql: str) -> dict:
    """Run a SQL query and return its last column, keyed by a tuple of the other columns."""
    rows = run_sql(data_dir / "sf0.01", with_shared_ctes(sql)).to_pylist()
    return {tuple(row.values())[:-1]: tuple(row.values())[-1] for row in rows}


def test_problems_are_counted_per_project(spark, run):
    problems_df, folder = run(catalogue, "validate_catalogue")
    counts = Counter(collect_sorted(problems_df, "project_id", "problem"))
    assert counts and read_stored_rows(spark, folder, "problem_counts.tsv") == [
        (*key, n) for key, n in counts.items()
    ]


@pytest.mark.parametrize(
    ("name", "key"), [("decode_images", "path"), ("clean_images", "objid")]
)
def test_unusable_images_are_written_to_quarantine_partition(data_dir, run, name, key):
    result_df, folder = run(images, name)
    version_dir = Path(Versions(folder).current().path)
    usable, quarantined = (
        pq.read_table(version_dir / f"verdict={v}") for v in ("usable", "quarantined")
    )
    source_table = "vault_files" if key == "path" else "image_rasters"
    source_keys = pq.read_table(data_dir / "sf0.01" / f"{source_table}.parquet")[
        key
    ].to_pylist()

    assert usable["error"].null_count == len(usable) and quarantined[
        "error"
    ].null_count == 0 < len(quarantined)
    assert sorted(usable[key].to_pylist() + quarantined[key].to_pylist()) == sorted(
        source_keys
    )
    result_keys = collect_sorted(result_df.where("pixel_sha256 is not null"), key)
    assert result_keys == sorted((value,) for value in usable[key].to_pylist())


@pytest.mark.parametrize("channels", [2, 3, 4])
def test_decoding_preserves_all_channels(spark, run, tmp_path, channels):
    image = np.random.default_rng(channels).integers(0, 256, (5, 7, channels), np.uint8)
    file = {"path": "a", "content": by_hand.encode_png(image, filters=range(5))}
    make_catalogue(spark, tmp_path, vault_files=[file])
    decoded_df, _ = run(images, "decode_images", tmp_path)
    digest = hashlib.sha256(image.tobytes()).hexdigest()
    assert collect_sorted(decoded_df) == [("a", None, 5, 7, channels, digest)]


def test_confusion_matrix_covers_held_out_objects(spark, run):
    scored_df, folder = run(models, "classify_native_features")
    counts = Counter(
        collect_sorted(scored_df.where("set != 'train'"), "set", "taxon", "predicted")
    )
    assert counts and read_stored_rows(spark, folder, "confusion.tsv") == [
        (*key, n) for key, n in counts.items()
    ]


def test_accuracy_is_reported_by_class_and_by_project(spark, data_dir, run):
    scored_df, folder = run(models, "classify_shape_features")
    objects = pq.read_table(data_dir / "sf0.01" / "catalogue_objects.parquet")
    projects_pdf = objects.select(["objid", "project_id"]).to_pandas()
    held_out_pdf = scored_df.where("set != 'train'").toPandas().merge(projects_pdf)
    held_out_pdf["right"] = held_out_pdf.taxon == held_out_pdf.predicted
    for name, group_col in {
        "class_accuracy.tsv": "taxon",
        "project_accuracy.tsv": "project_id",
    }.items():
        expected = (
            held_out_pdf.groupby(["set", group_col])
            .right.agg(["size", "mean"])
            .reset_index()
        )
        assert_same_rows(
            read_stored_rows(spark, folder, name),
            list(expected.itertuples(False, None)),
        )


def test_cluster_sizes_are_saved(spark, run):
    assigned_df, folder = run(models, "cluster_particles")
    sizes = Counter(cluster for (cluster,) in collect_sorted(assigned_df, "cluster"))
    assert read_stored_rows(spark, folder, "cluster_sizes.tsv") == list(sizes.items())


def test_saved_pca_loadings_are_orthonormal_and_explained_variance_matches_scores(run):
    scores_df, folder = run(models, "shape_components")
    model = json.loads(folder.read("model.json"))
    loadings = np.array(model["loadings"])
    assert loadings @ loadings.T == pytest.approx(np.eye(3), abs=1e-9)
    variances = scores_df.drop("objid").toPandas().var(ddof=0).to_numpy()
    assert model["variance_shares"] == pytest.approx(
        variances / loadings.shape[1], rel=2e-3
    )


def test_approx_class_coverage_is_close_to_exact_counts(spark, data_dir):
    exact_counts = query_exact_values(
        data_dir,
        """SELECT taxon, [count(*), count(DISTINCT sample_id),
                          count(DISTINCT (obj_latitude, obj_longitude))
                              FILTER (NOT isnan(obj_latitude) AND NOT isnan(obj_longitude))]
           FROM labelled_objects GROUP BY taxon""",
    )
    rows = classes.approx_class_coverage(spark, str(data_dir / "sf0.01")).collect()
    assert {(row.taxon,): row.n for row in rows} == {
        key: n for key, (n, *_) in exact_counts.items()
    }
    for taxon, _, *estimates in rows:
        assert estimates == pytest.approx(exact_counts[taxon,][1:], rel=0.05, abs=2)


def test_approx_dominant_taxa_include_all_above_frequency_threshold(spark, data_dir):
    exact_counts = query_exact_values(
        data_dir,
        """SELECT project_id, txo_id, count(*) FROM validated_objects
           WHERE txo_id IS NOT NULL GROUP BY ALL""",
    )
    totals = Counter()
    for (project, _), n in exact_counts.items():
        totals[project] += n
    rows = catalogue.approx_dominant_taxa(spark, str(data_dir / "sf0.01")).collect()
    assert {row[:2] for row in rows} >= {
        k for k, n in exact_counts.items() if n >= 0.02 * totals[k[0]]
    }
    for project, taxon, estimate, total in rows:
        assert total == totals[project] and exact_counts[project, taxon] >= 0.01 * total
        assert estimate == pytest.approx(exact_counts[project, taxon], abs=0.01 * total)


def test_approx_feature_quantiles_are_within_rank_error(spark, data_dir):
    exact_values = query_exact_values(
        data_dir,
        """SELECT taxon, name, list(number ORDER BY number)
           FROM (SELECT objid, taxon FROM labelled_objects)
           JOIN free_values USING (objid) JOIN project_columns USING (project_id, name)
           WHERE kind = 'number' AND number IS NOT NULL
               AND name NOT IN ('tag', 'x', 'y', 'bx', 'by', 'xstart', 'ystart')
           GROUP BY ALL""",
    )
    rows = features.approx_feature_quantiles(spark, str(data_dir / "sf0.01")).collect()
    assert {row[:2]: row.n for row in rows} == {
        key: len(values) for key, values in exact_values.items()
    }
    for taxon, name, n, *estimates in rows:
        values, tolerance = exact_values[taxon, name], 0.01 * n + 1
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def make_catalogue_with_fields(
    spark, folder: Path, fields: list[tuple[int, str]]
) -> Path:
    """Write the small catalogue, setting each object's free fields to their index in ``fields``."""
    free_values = {name: str(index) for index, (_, name) in enumerate(fields)}
    small_catalogue(
        spark,
        folder,
        catalogue_objects=[row | {"free": free_values} for row in OBJECTS],
        project_columns=[(*field, "number") for field in fields],
    )
    return folder


def read_first_lines(folder, count: int) -> list[list[str]]:
    part_paths = sorted(Path(folder.path).rglob("features_native.csv.gz/*/part-*"))
    files = [
        list(csv.reader(gzip.decompress(p.read_bytes()).decode().splitlines()))
        for p in part_paths
    ]
    return [files[0][0], *(line for lines in files for line in lines[1:])][:count]
