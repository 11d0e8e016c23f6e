"""Schema definitions for the stored tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ebbwatch.errors import MissingColumnError

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge schemas and named columns. A duplicate name keeps its first position and last type."""
    types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise :class:`MissingColumnError`, naming the source, if any required column is missing."""
    available_names = set(available)
    missing = [name for name in required if name not in available_names]
    if missing:
        raise MissingColumnError(f"Missing from {source_name}: {', '.join(missing)}")


_BASE_EVENT_SCHEMA = build_schema(
    user_id=STRING,
    event_time=STRING,
    event_type=STRING,
    session_id=LONG,
    country=STRING,
    device_type=STRING,
    paying=STRING,
)
EVENT_COLUMNS = tuple(_BASE_EVENT_SCHEMA.names)
CATEGORY_COLUMNS = ("country", "device_type")

# ``d`` is the row's arrival date and the data lake's partition column.
LAKE_EVENTS_SCHEMA = build_schema(_BASE_EVENT_SCHEMA, d=DATE)
SNAPSHOT_EVENTS_SCHEMA = build_schema(_BASE_EVENT_SCHEMA, event_time=TIMESTAMP_NTZ)
CLEAN_EVENTS_SCHEMA = build_schema(SNAPSHOT_EVENTS_SCHEMA, paying=BOOLEAN)

REGISTRY_SCHEMA = build_schema(user_id=STRING, estimated_install_time=TIMESTAMP_NTZ)
HORIZON_EVENTS_SCHEMA = build_schema(
    SNAPSHOT_EVENTS_SCHEMA, REGISTRY_SCHEMA, days_after_install=LONG
)

# The model's input features, in order.
FEATURES_SCHEMA = build_schema(
    total_events_7d=LONG,
    distinct_event_types_7d=LONG,
    total_sessions_7d=LONG,
    active_days_7d=LONG,
    avg_events_per_session_7d=DOUBLE,
    events_per_active_day=DOUBLE,
    paying_user=DOUBLE,
    time_to_first_session_min=DOUBLE,
    time_between_sessions_avg_min=DOUBLE,
    core_event_interaction_count_7d=LONG,
    session_duration_mean_min=DOUBLE,
    session_duration_max_min=DOUBLE,
    session_duration_total_min=DOUBLE,
    notifications_enabled=INT,
    early_monetization=INT,
    distinct_events_per_session=DOUBLE,
    days_with_notifications=LONG,
    max_gap_days=INT,
    event_density=DOUBLE,
    core_event_ratio=DOUBLE,
    monetization_latency=DOUBLE,
)
FEATURE_COLUMNS = tuple(FEATURES_SCHEMA.names)

SCORING_FEATURES_SCHEMA = build_schema(
    build_schema(user_id=STRING), FEATURES_SCHEMA, country=STRING, device_type=STRING
)
TRAINING_FEATURES_SCHEMA = build_schema(SCORING_FEATURES_SCHEMA, churn=INT)
PREDICTIONS_SCHEMA = build_schema(
    user_id=STRING, churn_probability=DOUBLE, churn_label=INT
)

SCALER_SCHEMA = build_schema(
    feature=STRING, feature_no=INT, center=DOUBLE, spread=DOUBLE
)
MODEL_SCALERS_SCHEMA = build_schema(build_schema(model_id=STRING), SCALER_SCHEMA)
MODEL_NODES_SCHEMA = build_schema(
    model_id=STRING,
    tree_no=INT,
    node_no=INT,
    is_leaf=BOOLEAN,
    feature=STRING,
    threshold=DOUBLE,
    left_no=INT,
    right_no=INT,
    leaf_value=DOUBLE,
    cover=DOUBLE,
    split_gain=DOUBLE,
)
# ``value`` is null for the slot reserved for a category's unseen values.
VOCABULARY_SCHEMA = build_schema(
    slot=INT, slot_name=STRING, category=STRING, value=STRING
)

TRAINING_RUNS_SCHEMA = build_schema(
    model_id=STRING,
    run_date=DATE,
    snapshot_run_id=STRING,
    features_run_id=STRING,
    accuracy=DOUBLE,
    churn_precision=DOUBLE,
    auc=DOUBLE,
)
