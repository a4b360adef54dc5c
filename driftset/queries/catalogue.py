"""Queries that profile and validate a catalogue before a dataset is built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftset.catalogue import Catalogue
from driftset.operators import changes, free_fields, inventory, objects, taxonomy
from driftset.plans.site_map import draw_site_map
from driftset.runtime import run_folder
from driftset.sources.versions import save


def sample_object_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sample's object counts and its project's total of validated objects."""
    tables = Catalogue(spark, sf_dir)
    return objects.sample_object_counts(
        tables["project_samples"], tables["catalogue_objects"]
    )


def page_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each project's first validated object and total count, as a pre-extraction check."""
    validated_df = Catalogue(spark, sf_dir).validated()
    return objects.paginate_objects(
        validated_df.select("project_id", "objid", "txo_id", "img_file_name"), 0, 1
    )


def discover_free_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the usability of the free fields declared by projects or found on their objects."""
    tables = Catalogue(spark, sf_dir)
    return free_fields.field_usage(tables.validated(), tables["project_columns"])


def validate_catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the validated objects that downstream stages would drop, with the reasons."""
    tables = Catalogue(spark, sf_dir)
    folder = run_folder(spark, "validation")
    problems = objects.find_catalogue_problems(
        tables.validated(),
        tables["project_samples"],
        tables["taxonomy"],
        tables["vault_files"],
    )
    quarantine = save(problems, folder / "quarantine.parquet")
    save(
        quarantine.groupBy("project_id", "problem").count(),
        folder / "problem_counts.tsv",
    )
    return quarantine


def approx_dominant_taxa(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate counts for the taxa with about 2% or more of a project's validated objects."""
    return objects.find_dominant_taxa(Catalogue(spark, sf_dir).validated())


def sampling_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct locations where validated objects were sampled."""
    return inventory.sampling_sites(Catalogue(spark, sf_dir).validated())


def site_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plot where validated objects were sampled and return the map's half-degree grid cells."""
    return draw_site_map(Catalogue(spark, sf_dir).validated(), run_folder(spark, "map"))


def annotator_credits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each project's annotators by number of objects validated, for dataset attribution."""
    tables = Catalogue(spark, sf_dir)
    return changes.rank_annotators(tables["label_changes"], tables["catalogue_objects"])


def taxon_lineages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lineage of every taxon referenced by a validated object."""
    tables = Catalogue(spark, sf_dir)
    return taxonomy.taxon_lineages(tables.validated(), tables["taxonomy"])


def resolve_linked_taxa(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve the full lineages of user-added taxa, flagging broken parent chains."""
    tables = Catalogue(spark, sf_dir)
    return taxonomy.resolve_linked_taxa(tables["taxon_links"], tables["taxonomy"])


def raw_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write validated object counts per original taxon, which curators use to define classes."""
    tables = Catalogue(spark, sf_dir)
    counts = taxonomy.taxon_counts(
        tables.validated(), tables["taxonomy"], "txo_display_name"
    )
    sorted_df = inventory.sort_by_lineage(inventory.raw_inventory(counts))
    return save(sorted_df, run_folder(spark, "inventory") / "orig_inventory.tsv")


def lineage_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the validated objects at and below every node of the taxonomy tree."""
    tables = Catalogue(spark, sf_dir)
    return taxonomy.lineage_rollup(
        taxonomy.taxon_counts(tables.validated(), tables["taxonomy"])
    )


def suggest_grouping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draft a grouping that merges rare taxa into ancestors until large enough to train on."""
    tables = Catalogue(spark, sf_dir)
    return taxonomy.suggest_grouping(
        taxonomy.taxon_counts(tables.validated(), tables["taxonomy"])
    )
