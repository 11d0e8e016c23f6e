"""Streaming jobs that maintain the install registry and cohort sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.operators.cohorts import install_dates, count_sliding_cohorts
from ebbwatch.operators.installs import find_new_registrations
from ebbwatch.operators.skew import UserLookup
from ebbwatch.rules import TRAINING_COHORT_AGE_DAYS
from ebbwatch.schemas import DATE, LONG, REGISTRY_SCHEMA, STRING, build_schema
from ebbwatch.session import union_all
from ebbwatch.sources.tables import VersionedTable
from ebbwatch.streaming.job import StreamJob

_WINDOW_COUNT_COLUMNS = ("window_users", "last_day_users")


class RegistryStream(StreamJob):
    """Registers each user once, using the rows from their first arrival date.

    Each date must arrive complete and in order, because registry entries are never updated.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = build_schema(REGISTRY_SCHEMA, added_on=DATE)
        self.registry = VersionedTable(spark, f"{self.path}/registry", schema)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        registered_df = UserLookup.of_users_in(batch_df).narrow(self.registry.read())
        self.registry.append(
            find_new_registrations(batch_df, registered_df, F.col("d")), batch_id
        )

    def read(self) -> DataFrame:
        return self.registry.read()


class CohortSizeStream(StreamJob):
    """Counts distinct users per sliding window of install dates, from registry rows.

    Counts are updated incrementally: each micro-batch applies the delta for its own users, so
    other users are not recounted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_days: int = TRAINING_COHORT_AGE_DAYS.length,
    ):
        super().__init__(spark, path)
        self.window_days = window_days
        self.dates = VersionedTable(
            spark,
            f"{self.path}/install_dates",
            build_schema(user_id=STRING, install_date=DATE),
        )
        self.sizes = VersionedTable(
            spark,
            f"{self.path}/cohort_sizes",
            build_schema(
                window_start=DATE,
                window_end=DATE,
                window_users=LONG,
                last_day_users=LONG,
            ),
        )

    @property
    def input_schema(self) -> StructType:
        return REGISTRY_SCHEMA

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = UserLookup.of_users_in(batch_df).narrow(
            self.dates.read(before=batch_id)
        )
        self.dates.append(
            install_dates(batch_df).join(existing_df, existing_df.columns, "left_anti"),
            batch_id,
        )
        new_dates_df = self.dates.written_in(batch_id)
        prior_dates_df = existing_df.join(new_dates_df, "user_id", "left_semi")

        def apply_sign(windows_df: DataFrame, sign: int) -> DataFrame:
            signed_counts = (
                (sign * F.col(name)).alias(name) for name in _WINDOW_COUNT_COLUMNS
            )
            return windows_df.select("window_end", *signed_counts)

        count_dfs = [
            apply_sign(self.sizes.read(before=batch_id), 1),
            apply_sign(count_sliding_cohorts(prior_dates_df, self.window_days), -1),
            apply_sign(
                count_sliding_cohorts(
                    prior_dates_df.union(new_dates_df), self.window_days
                ),
                1,
            ),
        ]
        sizes_df = (
            union_all(count_dfs)
            .groupBy("window_end")
            .agg(*(F.sum(name).alias(name) for name in _WINDOW_COUNT_COLUMNS))
            .withColumn("window_start", F.date_sub("window_end", self.window_days - 1))
        )
        self.sizes.replace(sizes_df, batch_id)

    def read(self) -> DataFrame:
        return self.sizes.read()
