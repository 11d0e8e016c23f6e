"""The install registry: CSV files with the header ``user_id,estimated_install_time``."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.errors import ConfigurationError, NotFoundError
from ebbwatch.functions.times import parse_time
from ebbwatch.schemas import REGISTRY_SCHEMA, STRING, build_schema
from ebbwatch.sources.sizing import tune_partitions_for_input
from ebbwatch.sources.tables import VersionedTable, version_label

# IDs are opaque strings and must not be trimmed, unescaped or have their line breaks converted.
_CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Preserve microseconds; Spark writes only milliseconds by default.
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Read timestamps as strings because Spark's parser silently accepts truncated values.
_RAW_CSV_SCHEMA = build_schema(
    REGISTRY_SCHEMA, estimated_install_time=STRING, malformed=STRING
)
_CSV_READ_OPTIONS = {**_CSV_DIALECT, "columnNameOfCorruptRecord": "malformed"}


class InstallRegistry:
    """A versioned install registry in which each incremental append writes only new users.

    A plain CSV file or directory of CSV files is supported read-only. To append to one, first copy
    it into a new registry with :meth:`replace`. Lines may end in LF or CRLF, and timestamps may
    include a time zone. Reads fail on an invalid header or on a non-empty install time that is not
    a complete date or timestamp.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # Disable compaction because each version's label records when its entries were added.
        make_table = partial(
            VersionedTable, spark, path, file_format="csv", compact_every=None
        )
        self._input = make_table(_RAW_CSV_SCHEMA, options=_CSV_READ_OPTIONS)
        self._output = make_table(REGISTRY_SCHEMA, options=_CSV_WRITE_OPTIONS)

    def read(self) -> DataFrame:
        """Read all entries, including duplicates."""
        return self.read_with_dates().select(*REGISTRY_SCHEMA.names)

    def read_with_dates(self) -> DataFrame:
        """Read all entries with ``added_on``: the run date for appended entries, otherwise null."""
        if versions := self._input.versions():
            entries = self._input.scan().withColumn(
                "added_on", version_label().try_cast("date")
            )
        elif self._is_plain_csv():
            reader = self.spark.read.schema(_RAW_CSV_SCHEMA).options(
                **_CSV_READ_OPTIONS
            )
            entries = reader.csv(self.path).withColumn(
                "added_on", F.lit(None).cast("date")
            )
        else:
            raise NotFoundError(f"No install registry at {self.path}")
        tune_partitions_for_input(
            self.spark, [version.path for version in versions] or [self.path]
        )
        # IDs are never null, but CSV cannot distinguish null from an empty string.
        user_id = F.coalesce("user_id", F.lit("")).alias("user_id")
        # Use a generator so downstream filters and projections cannot optimize the validation away.
        install_time = F.explode(self._checked_time()).alias("estimated_install_time")
        return entries.select(user_id, install_time, "added_on")

    def top_up_dates(self) -> set[date]:
        """Return the run dates of all appends since the registry was last replaced."""
        labels = (version.label for version in self._input.versions())
        return {date.fromisoformat(label) for label in labels if label}

    def replace(self, entries: DataFrame) -> None:
        """Replace the contents of the registry with ``entries``."""
        self._refuse_plain_csv()
        self._output.replace(entries)

    def add(self, entries: DataFrame, run_date: date) -> None:
        """Append ``entries``, which should contain only users who are not yet registered."""
        self._refuse_plain_csv()
        self._output.append(entries, label=run_date.isoformat())

    def _checked_time(self) -> Column:
        """Return the validated time as a one-element array, or null for headers and blank lines."""
        raw_time = F.rtrim("estimated_install_time", F.lit("\r"))
        path = F.lit(self.path)
        is_header = F.col("user_id").isin("user_id", "\ufeffuser_id") & (
            raw_time == _RAW_CSV_SCHEMA.names[1]
        )
        error_message = F.format_string("Unreadable time '%s' in %s", raw_time, path)
        parsed_time = F.when(
            raw_time != "",
            F.coalesce(parse_time(raw_time), F.raise_error(error_message)),
        )
        malformed = F.col("malformed")
        malformed_error = F.raise_error(
            F.format_string("Malformed line %s in %s", malformed, path)
        )
        return (
            F.when(is_header | malformed.rlike(r"^\s*$"), None)
            .when(malformed.isNotNull(), malformed_error)
            .otherwise(F.array(parsed_time))
        )

    def _is_plain_csv(self) -> bool:
        root = self._input.root
        return root.is_file() or any(".csv" in name for name in root.names())

    def _refuse_plain_csv(self) -> None:
        if self._is_plain_csv():
            raise ConfigurationError(
                f"{self.path} is plain CSV and cannot be changed safely; import it into a registry"
            )
