"""Expressions for taxonomic lineages: root-first paths such as ``/life/Crustacea/Copepoda``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)


def to_root_first(ancestors: Column | str) -> Column:
    """Reverse a leaf-first ancestor array into root-first order, dropping nulls."""
    return reverse(array_compact(ancestors))


def lineage_path(names: Column | str) -> Column:
    """Join names into a path. Returns ``/`` for an empty array and null for a null array."""
    return concat(lit("/"), array_join(names, "/"))


def split_lineage(path: Column | str) -> Column:
    """Split a path into its components. Returns an empty array for ``/``."""
    relative_path = substr(path, lit(2))
    return when(relative_path == "", array()).otherwise(split(relative_path, "/"))


def lineage_prefixes(path: Column | str) -> Column:
    """Return every non-root prefix of ``path``, including itself: ``/a``, ``/a/b``, and so on."""
    names = split_lineage(path)
    return transform(names, lambda _, index: lineage_path(F.slice(names, 1, index + 1)))


def common_prefix(left: Column, right: Column) -> Column:
    """Return the longest common prefix of two arrays."""
    matches = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    first_mismatch = array_position(array_append(matches, False), False)
    return F.slice(left, 1, (first_mismatch - 1).cast("int"))


def lowest_common_ancestor(path: Column | str) -> Column:
    """Aggregate a group's paths to their lowest common ancestor, or ``/`` if all are null.

    The common prefix of a set of arrays equals that of its minimum and maximum. Both support
    partial aggregation, so a group's paths never have to be collected in a single task.
    """
    names = split_lineage(path)
    return coalesce(lineage_path(common_prefix(F.min(names), F.max(names))), lit("/"))


def path_parent(path: Column | str) -> Column:
    """Return the parent path, or ``/`` for a top-level path."""
    return concat(lit("/"), regexp_extract(path, r"(?s)\A/(.*)/", 1))


def taxon_leaf(taxon: Column | str) -> Column:
    """Extract ``child`` from a ``child<parent`` name; other names are unchanged."""
    return substring_index(taxon, "<", 1)


def taxon_subpath(taxon: Column | str) -> Column:
    """Turn ``child<parent`` into ``parent/child`` at the last ``<``; other names are unchanged."""
    return regexp_replace(taxon, r"(?s)\A(.*)<(.*)\z", "$2/$1")


def class_lineage(ancestor_path: Column, taxon: Column | str) -> Column:
    """Build a class's lineage from the path of its members' common ancestor.

    If the class is named after that ancestor, the path is kept. Otherwise the class name replaces
    the last path component.
    """
    renamed_path = concat(path_parent(ancestor_path), lit("/"), taxon_subpath(taxon))
    matches_ancestor = substring_index(ancestor_path, "/", -1) == taxon_leaf(taxon)
    path = when(matches_ancestor, ancestor_path).otherwise(renamed_path)
    return regexp_replace(path, r"(?s)\A(.*?)//", "$1/")
