"""Exact deduplication with stateful streaming, using only built-in Spark functions.

Two texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.

1. The first streaming query reads new files and logs each row's SHA-256 digest with its
   *locator*: the file path and the row index within that file.
2. The second query tracks, per digest, the minimum id, the row count and the locator of the first
   occurrence. This state is stored on disk in RocksDB and never expires, so duplicates are
   detected however late they arrive. It contains no text.
3. Every later row with a known digest is a candidate duplicate. Its full text is compared once
   with the text at the stored locator, so a hash collision cannot merge different texts.

Both queries checkpoint to the job's directory and resume from there after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    expr,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from driftset.llm.steps import (
    AppendOnlyTable,
    get_scan_folder,
    materialize,
    text_or_empty,
)
from driftset.operators.joins import join_salted, broadcast_if_small
from driftset.runtime import configured, run_folder
from driftset.sources.folders import Folder

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}
# Applied unless the session overrides them. RocksDB allocates its memory off-heap.
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "128",
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}
_LOCATOR_TYPE = "struct<file: string, row: long>"
_OCCURRENCE_SCHEMA = (
    f"digest binary, doc_id long, locator {_LOCATOR_TYPE}, arrived timestamp"
)
_STATE_SCHEMA = f"digest binary, keep_id long, count long, first_seen {_LOCATOR_TYPE}"
# ``variant`` holds the row's text if it differs from its digest's first occurrence, otherwise null.
_VERIFICATION_SCHEMA = f"locator {_LOCATOR_TYPE}, digest binary, variant string"
# Filter the scan by file path only below this many files; beyond that, pruning saves little.
_MAX_LISTED_FILES = 1000


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space.

    The pattern skips single spaces, which account for nearly all runs.
    """
    return regexp_replace(text, r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _row_locator(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


class StreamingDeduplicator:
    """Incrementally deduplicates an append-only Parquet table of documents.

    Null text is treated as empty. Among duplicates, the row with the smallest id is kept,
    regardless of arrival order. Null ids sort last, and ties are broken by locator. Other columns
    are ignored, regardless of their names. An empty table produces empty results.

    Args:
        table: The source Parquet file or directory. Files may be added but never modified.
        folder: Directory that persists state and checkpoints between runs.
        digest: Hash function that maps normalised text to a binary key.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: Folder,
        folder: Folder,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self._spark = spark
        self._table = table
        self._folder = folder
        self._digest = digest
        self._state_changes = AppendOnlyTable(
            spark, folder / "state.parquet", _STATE_SCHEMA
        )
        self._checks = AppendOnlyTable(
            spark, folder / "checks.parquet", _VERIFICATION_SCHEMA
        )
        self._sightings = folder / "sightings.parquet"

    def catch_up(self, files_per_batch: int = 10_000) -> DataFrame:
        """Process all available files and return a keep/drop decision for every row seen so far.

        Returns:
            ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.
        """
        self._log_sightings(files_per_batch)
        self._update_state(files_per_batch)
        members = self._members()
        self._check_hits(members)
        return _select_survivors(self._split_collisions(members))

    def kept_rows(self, decisions: DataFrame) -> DataFrame:
        """Return the source table without the rows that ``decisions`` marks as dropped."""
        source_df = self._rows()
        dropped = broadcast_if_small(decisions.filter("not kept").select("locator"))
        keyed_df = source_df.select(
            _row_locator(source_df).alias("locator"), struct("*").alias("document")
        )
        return keyed_df.join(dropped, "locator", "left_anti").select("document.*")

    def _rows(self) -> DataFrame:
        return self._spark.read.parquet(self._table.pattern)

    def _run(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        writer = writer.option(
            "checkpointLocation", (self._folder / checkpoint_name).uri
        )
        conf = {
            key: self._spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        with configured(self._spark, conf | _ROCKSDB_PROVIDER_CONF):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()

    def _log_sightings(self, files_per_batch: int) -> None:
        reader = self._spark.readStream.schema(self._rows().schema)
        # The file stream source rejects a single-file path but accepts a glob that matches one.
        parent, _, name = self._table.pattern.rpartition("/")
        glob = "{}/{{{}}}".format(parent, name.replace(",", r"\,"))
        stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(glob)
        occurrences = stream_df.select(
            self._digest(normalise_whitespace(text_or_empty())).alias("digest"),
            col("doc_id").cast("long"),
            _row_locator(stream_df).alias("locator"),
            current_timestamp().alias("arrived"),
        )
        writer = occurrences.writeStream.format("parquet").option(
            "path", self._sightings.uri
        )
        self._run(writer, "sightings.checkpoint")

    def _update_state(self, files_per_batch: int) -> None:
        reader = self._spark.readStream.schema(_OCCURRENCE_SCHEMA)
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        state = (
            reader.parquet(self._sightings.pattern)
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("keep_id"),
                count("*").alias("count"),
                F.min(struct("arrived", "locator"))["locator"].alias("first_seen"),
            )
        )
        writer = state.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _batch_id: self._state_changes.append(batch_df)
        )
        self._run(writer, "state.checkpoint")

    def _members(self) -> DataFrame:
        """Join every row seen so far with the latest state of its digest.

        Counts only increase, so the state row with the highest count is the latest.
        """
        latest = F.max(struct("count", "keep_id", "first_seen")).alias("latest")
        duplicate_states = self._state_changes.read().filter("count > 1")
        groups = materialize(
            duplicate_states.groupBy("digest").agg(latest).select("digest", "latest.*")
        )
        occurrences = self._spark.read.schema(_OCCURRENCE_SCHEMA).parquet(
            self._sightings.pattern
        )
        joined = join_salted(
            occurrences, groups, ["digest"], spread_by="locator", counts=groups
        )
        return materialize(
            joined.selectExpr(
                "digest",
                "doc_id",
                "locator",
                "first_seen",
                "coalesce(keep_id, doc_id) as keep_id",
                "coalesce(count, 1L) as group_size",
            )
        )

    def _check_hits(self, members: DataFrame) -> None:
        candidates = members.filter("locator != first_seen").select(
            "locator", "digest", "first_seen"
        )
        candidates = materialize(
            candidates.join(self._checks.read(), "locator", "left_anti")
        )
        if candidates.isEmpty():
            return
        locators = candidates.selectExpr(
            "explode(array(locator, first_seen)) as locator"
        ).distinct()
        texts = self._texts_at(broadcast_if_small(locators))
        first_texts = texts.selectExpr("locator as first_seen", "text as first_text")
        counts = candidates.groupBy("first_seen").count()
        pairs = join_salted(
            candidates.join(texts, "locator"),
            first_texts,
            ["first_seen"],
            "left",
            "locator",
            counts,
        )
        missing_text_error = raise_error(
            concat(lit("a text has left "), col("first_seen.file"))
        )
        variant = when(
            col("text") != coalesce("first_text", missing_text_error), col("text")
        )
        self._checks.append(pairs.withColumn("variant", variant))

    def _texts_at(self, locators: DataFrame) -> DataFrame:
        source_df = self._rows()
        files = [
            file
            for (file,) in locators.select("locator.file")
            .distinct()
            .take(_MAX_LISTED_FILES)
        ]
        if len(files) < _MAX_LISTED_FILES:
            source_df = source_df.filter(
                source_df.metadataColumn("_metadata")["file_path"].isin(files)
            )
        keyed_df = source_df.select(_row_locator(source_df).alias("locator"), "text")
        matched_df = keyed_df.join(locators, "locator", "left_semi")
        return materialize(
            matched_df.withColumn("text", normalise_whitespace(text_or_empty()))
        )

    def _split_collisions(self, members: DataFrame) -> DataFrame:
        """Resolve hash collisions by regrouping the affected rows by their full text."""
        collisions = self._checks.read().filter("variant is not null").distinct()
        if collisions.isEmpty():
            return members.withColumn("variant", lit(""))
        # The prefix distinguishes a colliding empty text from rows that match the first occurrence.
        collisions = collisions.selectExpr("locator", "concat('=', variant) as variant")
        members = members.drop("keep_id", "group_size").join(
            collisions, "locator", "left"
        )
        members = members.fillna({"variant": ""})
        groups = members.groupBy("digest", "variant").agg(
            F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        return join_salted(members, groups, ["digest", "variant"], spread_by="locator")


def _select_survivors(members: DataFrame) -> DataFrame:
    """Mark the row with each group's smallest id as ``kept``, breaking ties by locator."""
    has_smallest_id = expr("doc_id <=> keep_id")
    group_keys = ["digest", "variant"]
    min_id_groups = (
        members.filter(has_smallest_id).filter("group_size > 1").groupBy(group_keys)
    )
    ties = min_id_groups.agg(
        count("*").alias("count"), F.min("locator").alias("winner")
    )
    ties = broadcast_if_small(ties.filter("count > 1"))
    members = join_salted(members, ties, group_keys, spread_by="locator", counts=ties)
    is_kept = has_smallest_id & expr("coalesce(winner = locator, true)")
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest", "locator"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by text with :class:`StreamingDeduplicator`, preserving all columns.

    Streaming requires a file source. A plain scan of a Parquet directory is read in place, so that
    directory must not change during the job. Any other input is first written to scratch storage.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "duplicates")
    if (table := get_scan_folder(documents)) is None:
        table = folder / "documents"
        documents.write.parquet(table.uri)
    deduplicator = StreamingDeduplicator(spark, table, folder / "stream")
    return deduplicator.kept_rows(deduplicator.catch_up())
