"""Raw catalogue responses to object requests, stored as JSON Lines.

Each document is one page of one sample. It contains a list of object ids and a parallel list of
details, where each detail lists values in the order the fields were requested. If the document has
a ``fields`` list, the values of those free fields follow at the end of each detail.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr

from driftset.batches import BatchStep, Columns, apply_steps, map_batches
from driftset.functions.cells import identifier, literal
from driftset.operators.objects import filter_by_samples
from driftset.runtime import run_concurrently, materialise
from driftset.sources.folders import Folder
from driftset.sources.versions import VersionedTable, Versions

Request = Callable[[int, int, int, int], Mapping[str, Any]]

DETAIL_FIELDS = (
    "status",
    "txo_id",
    "txo_display_name",
    "img_file_name",
    "obj_latitude",
    "obj_longitude",
)

# All other fields, including free fields, are strings.
_NUMERIC_FIELDS = {
    "txo_id": "bigint",
    "obj_latitude": "double",
    "obj_longitude": "double",
}
_DOCUMENT_SCHEMA = (
    "project_id bigint, sample_id bigint, object_ids array<bigint>,"
    " details array<array<string>>, fields array<string>, unparsed string"
)


def download_responses(
    samples: DataFrame,
    request_page: Request,
    folder: Folder,
    page_size: int = 10_000,
    connections: int = 16,
) -> Folder:
    """Download the responses for all objects in ``samples`` to a new version of ``folder``.

    Each sample's object count is requested first. Pages are then partitioned independently, so a
    very large sample is fetched in parallel over all ``connections``. Returns the version's folder.

    Args:
        request_page: Runs on executors. Takes a project, sample, offset and page size, and returns
            the page's ``object_ids`` and ``details`` in a stable order, and the sample's ``total``.
    """

    def fetch_totals(batch: pa.RecordBatch) -> Columns:
        keys = zip(batch["project_id"].to_pylist(), batch["sample_id"].to_pylist())
        return {
            "total": [
                request_page(project, sample, 0, 1)["total"] for project, sample in keys
            ]
        }

    def fetch_pages(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row in batch.to_pylist():
            page = request_page(
                row["project_id"], row["sample_id"], row["start"], page_size
            )
            yield {"document": [json.dumps({**page, **row})]}

    sample_keys = samples.select("project_id", "sample_id").repartition(
        connections, "sample_id"
    )
    page_requests = (
        apply_steps(sample_keys, BatchStep(fetch_totals, "total bigint"))
        .filter("total > 0")
        .withColumn("start", expr(f"explode(sequence(0, total - 1, {page_size}))"))
        .repartition(connections, "sample_id", "start")
    )
    with Versions(folder).next_version() as version:
        map_batches(page_requests, fetch_pages, "document string").write.text(
            version.uri
        )
    return version


class Responses:
    """Reader for the response files under a folder. ``layout`` lists the detail fields in order."""

    def __init__(
        self, spark: SparkSession, folder: Folder, layout: Sequence[str] = DETAIL_FIELDS
    ) -> None:
        self._layout = list(layout)
        self._further = [name for name in layout if name not in DETAIL_FIELDS]
        documents = spark.read.json(
            folder.pattern,
            schema=_DOCUMENT_SCHEMA,
            columnNameOfCorruptRecord="unparsed",
            recursiveFileLookup=True,
        ).withColumns(
            {"file": col("_metadata.file_path"), "fields": coalesce("fields", array())}
        )
        self._documents = documents.withColumn("problem", expr(self._problem_sql()))

    def objects(
        self,
        project: int | None = None,
        samples: Sequence[int] | None = None,
        status: str | None = "V",
        fields: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return one typed row per object in the valid documents.

        Args:
            project: Keep only this project.
            samples: Keep only these samples.
            status: Keep only objects with this status; ``None`` keeps all.
            fields: The fields to return in addition to the three id columns; defaults to all.
        """
        fields = self._layout if fields is None else list(fields)
        required_fields = fields if status is None else [*fields, "status"]
        if missing_fields := sorted(set(required_fields) - set(self._layout)):
            raise ValueError(f"the responses do not hold {', '.join(missing_fields)}")

        documents = self._documents.filter("problem is null")
        if project is not None:
            documents = documents.filter(col("project_id") == project)
        if samples is not None:
            documents = documents.filter(col("sample_id").isin(*samples))
        objects = _explode_documents(documents)
        if status is not None:
            objects = objects.filter(expr(self._value_sql("status")) == status)
        field_exprs = (
            f"{self._value_sql(name)} as {identifier(name)}" for name in fields
        )
        return objects.selectExpr("objid", "project_id", "sample_id", *field_exprs)

    def catalogue_objects(self) -> DataFrame:
        """Return all objects in the schema of the ``catalogue_objects`` input table.

        The ``free`` map holds the layout's extra fields and those listed in each document.
        """
        trailing_sql = f"slice(detail, {len(self._layout) + 1}, size(fields))"
        values_sql = f"concat(array({', '.join(map(self._value_sql, self._further))}), {trailing_sql})"
        return _explode_documents(self._documents.filter("problem is null")).selectExpr(
            "objid",
            "project_id",
            "sample_id",
            *(f"{self._value_sql(name)} as {name}" for name in DETAIL_FIELDS),
            f"map_from_arrays({self._free_names_sql()}, {values_sql}) as free",
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid documents, with columns ``file``, ``problem`` and ``document``."""
        json_sql = "to_json(struct(project_id, sample_id, object_ids, details, fields))"
        return self._documents.filter("problem is not null").selectExpr(
            "file", "problem", f"coalesce(unparsed, {json_sql}) as document"
        )

    def _value_sql(self, name: str) -> str:
        raw_value_sql = f"get(detail, {self._layout.index(name)})"
        return f"try_cast({raw_value_sql} as {_NUMERIC_FIELDS.get(name, 'string')})"

    def _free_names_sql(self) -> str:
        return f"concat(array({', '.join(map(literal, self._further))}), fields)"

    def _problem_sql(self) -> str:
        cast_failure_sql = "".join(
            f" or get(detail, {index}) is not null and {self._value_sql(name)} is null"
            for index, name in enumerate(self._layout)
            if name in _NUMERIC_FIELDS
        )
        names_sql = self._free_names_sql()
        return f"""
            case
                when unparsed is not null then 'unparsable'
                when project_id is null or object_ids is null or details is null
                    then 'incomplete'
                when size(object_ids) != size(details) then 'unequal_lists'
                when size(array_distinct(array_compact({names_sql}))) != size({names_sql})
                    then 'bad_fields'
                when exists(object_ids, objid -> objid is null)
                    or exists(details, detail ->
                        detail is null
                        or size(detail) != {len(self._layout)} + size(fields){cast_failure_sql})
                    then 'bad_entry'
            end
        """


def _explode_documents(documents: DataFrame) -> DataFrame:
    explode_sql = "inline(arrays_zip(object_ids, details)) as (objid, detail)"
    return documents.selectExpr("project_id", "sample_id", "fields", explode_sql)


def import_responses(responses: Responses, quarantine_folder: Folder) -> DataFrame:
    """Parse and materialise the responses as ``catalogue_objects``, for jobs that reread it.

    Invalid documents are written to ``quarantine_folder``.
    """
    objects = responses.catalogue_objects()
    spark = objects.sparkSession
    materialised_df, _ = run_concurrently(
        spark,
        lambda: materialise(objects),
        lambda: VersionedTable(spark, quarantine_folder).write(responses.quarantine()),
    )
    return materialised_df


def scan_responses(
    responses: Responses, samples: DataFrame, quarantine_folder: Folder, **options: Any
) -> DataFrame:
    """Return the objects in ``samples`` and write invalid documents to ``quarantine_folder``.

    Args:
        options: Forwarded to :meth:`Responses.objects`.
    """
    VersionedTable(samples.sparkSession, quarantine_folder).write(
        responses.quarantine()
    )
    objects = responses.objects(**options)
    return filter_by_samples(objects, samples).select(*map(identifier, objects.columns))
