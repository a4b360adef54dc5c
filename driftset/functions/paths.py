"""Expressions for object file paths, relative to the dataset directory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    substring_index,
    when,
)

# Top-level names with this prefix hold intermediate data and are excluded from releases.
WORKING_PREFIX = "orig_"
ORIGINALS_DIR = "orig_imgs"
IMAGES_DIR = "imgs"


def file_extension(name: Column | str) -> Column:
    """Extract the ASCII alphanumeric file extension, or an empty string if there is none."""
    return regexp_extract(name, r"\.([A-Za-z0-9]+)\z", 1)


def file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def top_level_name(path: Column | str) -> Column:
    return substring_index(path, "/", 1)


def class_folder(taxon: Column | str = "taxon") -> Column:
    """Escape a class name as a single directory name. Distinct classes never collide."""
    escaped = replace(replace(taxon, lit("%"), lit("%25")), lit("/"), lit("%2F"))
    only_dots = btrim(taxon, lit(".")) == ""
    return when(only_dots, replace(taxon, lit("."), lit("%2E"))).otherwise(escaped)


def original_path(
    objid_col: str = "objid", file_name_col: str = "img_file_name"
) -> Column:
    """Return ``orig_imgs/<objid>.<ext>``, or null if the object has no file name."""
    stem = col(objid_col).cast("string")
    return concat(
        lit(f"{ORIGINALS_DIR}/"), stem, lit("."), file_extension(file_name_col)
    )


def image_path(objid_col: str = "objid", taxon_col: str = "taxon") -> Column:
    """Return ``imgs/<class>/<objid>.png``."""
    stem = col(objid_col).cast("string")
    return concat(
        lit(f"{IMAGES_DIR}/"), class_folder(taxon_col), lit("/"), stem, lit(".png")
    )


def objid_from_path(path: Column | str) -> Column:
    """Parse the objid from a path's file name, or return null if it is not an integer."""
    return substring_index(file_name(path), ".", 1).try_cast("bigint")


def is_image_path(path_col: str = "relative_path") -> Column:
    """Check whether a path looks like a processed image, whether or not an object references it."""
    return col(path_col).startswith(f"{IMAGES_DIR}/") & col(path_col).endswith(".png")


def is_safe_relative_path(path_col: str) -> Column:
    """Guard against path traversal: no empty, ``.`` or ``..`` components and no NUL characters."""
    return ~col(path_col).rlike(r"(\A|/)\.{0,2}(/|\z)|\x00")
