"""One-hot encoding of country and device type.

Each categorical column gets one vector slot per training value, in code point order, followed by
one slot for all values not seen in training.
"""

from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.cleaning import category_or_unknown
from ebbwatch.operators.ordering import row_count, running_in_ranges
from ebbwatch.schemas import CATEGORY_COLUMNS, INT, STRING, build_schema
from ebbwatch.session import checkpoint_with_metrics, create_dataframe


class OneHotSlot(NamedTuple):
    """A position in the one-hot vector. ``value`` is ``None`` in the slot for unseen values."""

    name: str
    category: str
    value: str | None


def fit_vocabulary(users: DataFrame) -> DataFrame:
    """Build the one-hot vocabulary from training rows, with no limit on cardinality."""
    values = F.array(*map(category_or_unknown, CATEGORY_COLUMNS))
    seen = users.select(F.posexplode(values).alias("category_no", "value")).distinct()
    category_nos = range(len(CATEGORY_COLUMNS))
    unseen = create_dataframe(
        users.sparkSession,
        [(category_no, None) for category_no in category_nos],
        build_schema(category_no=INT, value=STRING),
    )
    slots, metrics = checkpoint_with_metrics(
        seen.union(unseen),
        first_slots=F.array(
            *(F.count_if(F.col("category_no") < i) for i in category_nos)
        ),
    )
    value_order = [F.asc_nulls_last("value")]
    indexed = running_in_ranges(slots, ["category_no"], value_order, values=row_count())
    slot = F.get(F.lit(metrics["first_slots"]), "category_no") + F.col("values_before")
    category = F.get(F.lit(list(CATEGORY_COLUMNS)), "category_no")
    suffix = F.coalesce(F.concat(F.lit("_"), "value"), F.lit(" (unseen)"))
    return indexed.select(
        slot.cast("int").alias("slot"),
        F.concat(category, suffix).alias("slot_name"),
        category.alias("category"),
        "value",
    )


def encode(users: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``<category>_slot`` for each category, ``slot_count``, and the ``one_hot`` vector.

    The vocabulary is joined rather than collected, so Spark broadcasts it only if it is small.
    """
    unseen_slots = dict(
        vocabulary.filter(F.isnull("value")).select("category", "slot").collect()
    )
    encoded, index_cols, offset = users, [], 0
    for category in CATEGORY_COLUMNS:
        value_col, slot_col, index_col = (
            f"{category}_{suffix}" for suffix in ("value", "slot", "place")
        )
        lookup = vocabulary.filter(F.col("category") == category).select(
            "value", "slot"
        )
        size = unseen_slots[category] - offset + 1
        encoded = (
            encoded.withColumn(value_col, category_or_unknown(category))
            .join(lookup.toDF(value_col, slot_col), value_col, "left")
            .drop(value_col)
            .fillna({slot_col: unseen_slots[category]})
            .withColumn(index_col, F.col(slot_col) - offset)
            # Setting the cardinality in the metadata saves the encoder a pass over the data.
            .withMetadata(index_col, {"ml_attr": {"type": "nominal", "num_vals": size}})
        )
        index_cols.append(index_col)
        offset += size

    vector_cols = [f"{index_col}_vector" for index_col in index_cols]
    encoder = OneHotEncoder(
        inputCols=index_cols, outputCols=vector_cols, dropLast=False
    ).fit(encoded)
    assembler = VectorAssembler(inputCols=vector_cols, outputCol="one_hot")
    assembled = assembler.transform(encoder.transform(encoded))
    return assembled.drop(*index_cols, *vector_cols).withColumn(
        "slot_count", F.lit(offset)
    )
