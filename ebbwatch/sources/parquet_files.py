"""Parquet reader that handles inconsistent column types and corrupt files."""

from collections.abc import Collection, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.schemas import build_schema

_FILE_PATH_COLUMN = "_metadata.file_path"


class ParquetFiles:
    """Reads the files under ``paths``, which are partition directories if ``base_path`` is set.

    A file's *read schema* is ``schema`` with the column types actually stored in that file. Footers
    and rows are read on the executors. Only each file's path and row count are collected.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        base_path: str | None = None,
    ):
        self.spark = spark
        self.paths = list(paths)
        self.schema = schema
        self.is_partitioned = base_path is not None
        self._options = (
            {"basePath": base_path, "pathGlobFilter": "*.parquet"} if base_path else {}
        )

    def read(self, read_schema: StructType) -> DataFrame:
        """Read all files with one schema. A corrupt file or schema mismatch fails the job."""
        return self._reader().schema(read_schema).parquet(*self.paths)

    def common_layout(self) -> StructType | None:
        """Return the merged read schema of all readable footers, or None if inference fails."""
        return self._layout_of(self.paths)

    def read_intact(self) -> tuple[list[DataFrame], list[str]]:
        """Return one DataFrame of valid files per read schema, and the paths of corrupt files.

        A file is valid if its row count, with all columns decoded, matches the count in its footer.
        """
        footers_df = self._read_leniently(StructType())
        # inputFiles() and the file metadata column format URIs without a host differently.
        input_files = {
            path.replace(":///", ":/", 1) for path in footers_df.inputFiles()
        }
        footer_counts = self._count_rows(footers_df)
        corrupt_files = self._without_footer(
            sorted(input_files.difference(footer_counts))
        )

        valid_dfs = []
        tried_schemas = []
        pending_files = set(footer_counts)
        common_schema = self.common_layout()
        while pending_files:
            sample_file = min(pending_files)
            read_schema = (
                common_schema
                or self._layout_of([_escape_glob(sample_file)])
                or self.schema
            )
            if read_schema not in tried_schemas:
                tried_schemas.append(read_schema)
                df = self._read_leniently(read_schema).filter(
                    _build_file_filter(pending_files, footer_counts)
                )
                valid_files = {
                    path
                    for path, _ in self._count_rows(df).items() & footer_counts.items()
                }
                valid_dfs.append(
                    self.read(read_schema).filter(
                        _build_file_filter(
                            valid_files, [*footer_counts, *corrupt_files]
                        )
                    )
                )
                pending_files -= valid_files
            if sample_file in pending_files:
                pending_files.remove(sample_file)
                corrupt_files.append(sample_file)
        return valid_dfs, sorted(map(unquote, corrupt_files))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(**self._options, ignoreCorruptFiles=False)

    def _read_leniently(self, read_schema: StructType) -> DataFrame:
        """Read each file with ``read_schema`` up to its first error, ignoring missing files."""
        reader = self._reader().options(
            ignoreCorruptFiles=True, ignoreMissingFiles=True
        )
        return reader.schema(read_schema).parquet(*self.paths)

    def _count_rows(self, df: DataFrame) -> dict[str, int]:
        """Count rows per file. Every column is also counted to prevent column pruning."""
        counts = df.groupBy(_FILE_PATH_COLUMN).agg(
            F.count("*"), *map(F.count, df.columns)
        )
        return {path: count for path, count, *_ in counts.collect()}

    def _layout_of(self, paths: Sequence[str]) -> StructType | None:
        reader = self._reader().options(mergeSchema=True, ignoreCorruptFiles=True)
        try:
            df = reader.parquet(*paths)
        except (Py4JJavaError, AnalysisException):
            return None
        inferred_fields = [
            field for field in df.schema if field.name in self.schema.names
        ]
        return build_schema(self.schema, StructType(inferred_fields))

    def _without_footer(self, zero_row_files: list[str]) -> list[str]:
        """Return the files that are corrupt rather than empty, bisecting on strict read errors."""
        try:
            if zero_row_files:
                self._reader().option("mergeSchema", True).parquet(
                    *map(_escape_glob, zero_row_files)
                )
            return []
        except (Py4JJavaError, AnalysisException):
            if not (mid := len(zero_row_files) // 2):
                return zero_row_files
            return self._without_footer(zero_row_files[:mid]) + self._without_footer(
                zero_row_files[mid:]
            )


def _build_file_filter(
    included_files: Collection[str], all_files: Collection[str]
) -> Column:
    """Build a file-pruning predicate from the shorter of the include and exclude lists."""
    excluded_files = set(all_files).difference(included_files)
    if len(excluded_files) <= len(included_files):
        return ~F.col(_FILE_PATH_COLUMN).isin(sorted(excluded_files))
    return F.col(_FILE_PATH_COLUMN).isin(sorted(included_files))


def _escape_glob(name: str) -> str:
    """URL-decode a file path and escape glob characters so it matches only that file."""
    return "".join(
        f"\\{char}" if char in "*?[]{}\\" else char for char in unquote(name)
    )
