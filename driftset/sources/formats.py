"""Dataset table formats: Parquet for working state, CSV and TSV for human-readable tables."""

from __future__ import annotations

import csv
import gzip
import io
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftset.functions.cells import MISSING_VALUE
from driftset.sources import exact_names
from driftset.sources.folders import Folder

# Empty fields are read as null anyway, and an empty nullValue would also turn quoted empty strings
# into nulls. Use this Unicode noncharacter, which never appears in text, as nullValue instead.
_SENTINEL_CHAR = chr(0xFFFF)


def _glob_patterns(folders: Folder | Sequence[Folder]) -> list[str]:
    return [
        folder.pattern
        for folder in ([folders] if isinstance(folders, Folder) else folders)
    ]


@dataclass(frozen=True)
class Parquet:
    compression: str = "snappy"

    def write(
        self, df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
    ) -> None:
        writer = exact_names.with_stored_names(df).write.partitionBy(*partition_by)
        writer.parquet(folder.uri, compression=self.compression)

    def read(
        self,
        spark: SparkSession,
        folder: Folder | Sequence[Folder],
        schema: StructType | str | None = None,
    ) -> DataFrame:
        if exact_names.has_stored_names(schema):
            reader = exact_names.case_sensitive_session(spark).read.schema(schema)
            return exact_names.rebind_to_session(
                reader.parquet(*_glob_patterns(folder)), spark
            )
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(*_glob_patterns(folder))

    def empty_part(self, schema: StructType) -> bytes:
        """Return the bytes of a part file with the schema but no rows."""
        buffer = io.BytesIO()
        pq.ParquetWriter(
            buffer, to_arrow_schema(exact_names.stored_schema(schema))
        ).close()
        return buffer.getvalue()


@dataclass(frozen=True)
class Delimited:
    """Delimited text with a header and RFC 4180 quoting, so that any value round-trips."""

    separator: str = ","
    missing: str = ""
    compression: str = "none"

    def write(
        self, df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
    ) -> None:
        options = {
            "extension": "tsv" if self.separator == "\t" else "csv",
            "compression": self.compression,
            # The default level takes 50% longer and barely improves compression of numeric data.
            "zlib.compress.level": "BEST_SPEED",
        }
        writer = (
            exact_names.with_stored_names(df)
            .write.partitionBy(*partition_by)
            .options(**options)
        )
        writer.csv(folder.uri, nullValue=self.missing, **self._dialect())

    def read(
        self,
        spark: SparkSession,
        folder: Folder | Sequence[Folder],
        schema: StructType | str | None = None,
        line_end: str | None = "\n",
    ) -> DataFrame:
        """Read a file or a directory of part files, failing on malformed rows or a header mismatch.

        Types are inferred only if no ``schema`` is given. For files written by other programs,
        pass ``line_end=None`` to auto-detect the line separator.
        """
        return spark.read.csv(
            _glob_patterns(folder),
            schema=schema,
            inferSchema=schema is None,
            enforceSchema=exact_names.has_stored_names(schema),
            mode="FAILFAST",
            multiLine=True,
            lineSep=line_end,
            nullValue=self.missing or _SENTINEL_CHAR,
            **self._dialect(),
        )

    def header(self, spark: SparkSession, folder: Folder) -> list[str]:
        return spark.read.csv(folder.pattern, multiLine=True, **self._dialect()).columns

    def empty_part(self, schema: StructType) -> bytes:
        """Return the bytes of a part file with the header but no rows."""
        buffer = io.StringIO()
        column_names = map(exact_names.stored_name, schema)
        csv.writer(buffer, delimiter=self.separator, lineterminator="\n").writerow(
            column_names
        )
        content = buffer.getvalue().encode()
        return (
            gzip.compress(content, mtime=0) if self.compression == "gzip" else content
        )

    def _dialect(self) -> dict[str, str | bool]:
        return {
            "header": True,
            "sep": self.separator,
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


PARQUET = Parquet()
CSV = Delimited()
TSV = Delimited(separator="\t")
CSV_GZ = Delimited(missing=MISSING_VALUE, compression="gzip")

_BY_EXTENSION = {".parquet": PARQUET, ".csv": CSV, ".tsv": TSV, ".csv.gz": CSV_GZ}


def infer_format(name: str, compression: str | None = None) -> Parquet | Delimited:
    """Infer a table's format from its file extension, optionally overriding the compression."""
    for extension, table_format in _BY_EXTENSION.items():
        if name.endswith(extension):
            return replace(
                table_format, compression=compression or table_format.compression
            )
    raise ValueError(f"{name!r} ends in none of {', '.join(_BY_EXTENSION)}")
