"""Generators for small synthetic test tables dominated by edge cases.

Timestamps fall on a six-hour grid, plus or minus a microsecond, so ties and window boundaries are
frequent. The data is skewed: one user has a third of the events, half of them in one session.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from ebbwatch.model.trees import Node, Tree
from ebbwatch.rules import CORE_EVENTS, DEFAULT_RULES
from ebbwatch.schemas import (
    DOUBLE,
    FEATURE_COLUMNS,
    FEATURES_SCHEMA,
    LAKE_EVENTS_SCHEMA,
    MODEL_NODES_SCHEMA,
    MODEL_SCALERS_SCHEMA,
    REGISTRY_SCHEMA,
    SCORING_FEATURES_SCHEMA,
    STRING,
    TRAINING_FEATURES_SCHEMA,
    build_schema,
)
from tests.support import write_table

EDGE_CASE_IDS = [
    "",
    " ",
    "007",
    "7",
    "Ab",
    "ab",
    " ab",
    "a,b",
    'a"b',
    "a\\",
    "a\nb",
    "a\r\nb",
    "ü",
    "#1",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-02-30",
    "2025-03-01 24:00:00",
    "2025-03-01 12:00",
]
BOUNDARY_TIMESTAMPS = [
    "1970-01-01 00:00:01",
    "2017-12-31 23:59:59.999999",
    "2018-01-01",
    "2030-12-31",
    "2030-12-31 00:00:00.000001",
    "2025-03-09 02:30:00",
]
# The last two values sort differently in code point order and UTF-16 order.
CATEGORIES = [None, "unknown", "", "US", "us", "US ", "all", "Ａ", "\U0001f600"]
EVENT_TYPES = [
    *CORE_EVENTS[:2],
    *DEFAULT_RULES.notification_events * 2,
    "Session_Start",
    "",
    "x",
]

_FIRST_ARRIVAL = date(2025, 2, 1)
_LAST_ARRIVAL = date(2025, 7, 2)
_INSTALL_DATES = [
    *(
        date(2025, 6, 30) - timedelta(days=age)
        for age in (122, 121, 120, 105, 92, 91, 90, 23)
    ),
    *(date(2025, 6, day) for day in (16, 18, 22, 22, 22, 23, 27)),
]
_DAYS_AFTER_INSTALL = [0, 0, 0, 0, 1, 3, 7, 7, 8, 14, 29, 30, 45, 60, 61, 90, 91]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    user_ids = [*EDGE_CASE_IDS, *(f"user{i}" for i in range(70))]
    install_times = {
        user_id: datetime.combine(rng.choice(_INSTALL_DATES), datetime.min.time())
        + timedelta(hours=rng.choice([0, 0, 18]))
        for user_id in user_ids
    }
    tables = {
        "app_events": (make_edge_case_events(rng, install_times), LAKE_EVENTS_SCHEMA),
        "install_registry": (_make_registry_rows(rng, install_times), REGISTRY_SCHEMA),
        "training_features": (
            _make_feature_run_rows(rng, user_ids, True),
            build_schema(TRAINING_FEATURES_SCHEMA, run_id=STRING),
        ),
        "scoring_features": (
            _make_feature_run_rows(rng, user_ids, False),
            build_schema(SCORING_FEATURES_SCHEMA, run_id=STRING),
        ),
    }
    scalers, nodes = _make_model_rows(rng)
    tables |= {
        "model_scalers": (scalers, MODEL_SCALERS_SCHEMA),
        "model_nodes": (nodes, MODEL_NODES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        write_table(output_dir / f"{name}.parquet", rng.sample(rows, len(rows)), schema)


def make_edge_case_events(
    rng: random.Random, install_times: dict[str, datetime]
) -> list[tuple]:
    def sample_or_default(
        edge_cases: list, default: object, probability: float = 0.05
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else default

    def make_event_rows(
        user_id: str, install_time: datetime, session_id: int
    ) -> list[tuple]:
        event_time = install_time + timedelta(
            days=rng.choice(_DAYS_AFTER_INSTALL),
            hours=rng.choice([0, 0, 6, 18]),
            microseconds=rng.choice([0, 0, 0, 0, 1, -1]),
        )
        payload = (
            sample_or_default([None], rng.choice(EVENT_TYPES)),
            sample_or_default([None, -1, -2, 0], session_id, 0.1),
            rng.choice(CATEGORIES),
            rng.choice(CATEGORIES[:4]),
            rng.choice([None, "true", "TRUE", "false", "1", "yes", " true"]),
        )
        rows = []
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            arrival_date = event_time.date() + timedelta(
                days=sample_or_default([1, 8, 9, 20, 21, 50], 0, 0.3)
            )
            raw_timestamp = sample_or_default(
                INVALID_TIMESTAMPS,
                sample_or_default(
                    BOUNDARY_TIMESTAMPS,
                    _format_timestamp_randomly(rng, event_time),
                    0.01,
                ),
            )
            partition_date = min(max(arrival_date, _FIRST_ARRIVAL), _LAST_ARRIVAL)
            rows.append(
                (
                    sample_or_default([None], user_id, 0.02),
                    raw_timestamp,
                    *payload,
                    partition_date,
                )
            )
        return rows

    rows = [
        row
        for user_id, install_time in install_times.items()
        for _ in range(rng.choice([1, 2, 5, 10, 20]))
        for row in make_event_rows(user_id, install_time, rng.randint(1, 4))
    ]
    for _ in range(len(rows) // 3):
        session_id = rng.choice([1, rng.randint(2, 200)])
        skewed_rows = make_event_rows("heavy", datetime(2025, 3, 5), session_id)
        rows += [row for row in skewed_rows if row[1] not in BOUNDARY_TIMESTAMPS]
    return [*rows, ("timeless", "n/a", "x", 1, None, None, None, date(2025, 6, 25))]


def make_random_tree(rng: random.Random, num_features: int, max_depth: int) -> Tree:
    """Build a random tree with features repeated along paths and thresholds that occur in the data."""
    nodes: list[Node | None] = []

    def build_subtree(remaining_depth: int) -> int:
        node_id = len(nodes)
        nodes.append(None)
        if remaining_depth == 0 or rng.random() < 0.15:
            leaf_value = rng.randint(-1000, 1400) / 1024
            nodes[node_id] = Node(
                -1, 0.0, -1, -1, leaf_value, float(rng.randint(1, 50)), 0.0
            )
        else:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            cover = nodes[left].cover + nodes[right].cover
            split = rng.randrange(num_features), rng.choice([-0.5, 0.0, 0.5])
            nodes[node_id] = Node(
                *split, left, right, 0.0, cover, float(rng.randint(1, 4))
            )
        return node_id

    build_subtree(max_depth)
    return tuple(nodes)


def _format_timestamp_randomly(rng: random.Random, timestamp: datetime) -> str:
    return rng.choice(
        [
            timestamp.isoformat(" "),
            timestamp.isoformat(timespec="microseconds") + "Z",
            (timestamp + timedelta(hours=14)).isoformat() + "+14:00",
            (timestamp - timedelta(minutes=30)).isoformat() + "-00:30",
        ]
    )


def _make_registry_rows(
    rng: random.Random, install_times: dict[str, datetime]
) -> list[tuple]:
    rows = [("heavy", datetime(2025, 3, 5))] * 2 + [("silent", datetime(2025, 6, 22))]
    for user_id, install_time in install_times.items():
        candidate_times = [install_time] * 6 + [
            install_time + timedelta(days=days) for days in (-2, 2, 40, 100)
        ]
        for _ in range(rng.choice([0, 0, 1, 1, 1, 2, 3])):
            rows.append(
                (user_id, rng.choice([*candidate_times, None, datetime(1970, 1, 1)]))
            )
    return rows


def _make_feature_run_rows(
    rng: random.Random, user_ids: list[str], include_label: bool
) -> list[tuple]:
    rows = []
    for run_id in ("2025-01-27", "2025-01-27_03-12-05", "2025-01-28"):
        for user_id in rng.sample(user_ids, 53):
            features = {
                field.name: (float if field.dataType == DOUBLE else int)(
                    rng.choice([0, 1, 2, 90])
                )
                for field in FEATURES_SCHEMA
            }
            features |= {
                "paying_user": 0.1,
                "event_density": features["events_per_active_day"],
                "monetization_latency": rng.choice([-1.0, rng.random() * 1e4]),
            }
            categories = (
                CATEGORIES if include_label else [*CATEGORIES, "never trained on"]
            )
            label = [int(rng.random() < 0.6)] if include_label else []
            rows.append(
                (
                    user_id,
                    *features.values(),
                    *rng.choices(categories, k=2),
                    *label,
                    run_id,
                )
            )
    return rows


def _make_model_rows(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    scalers, nodes = [], []
    model_specs = [("2024-01-01_00-00-00", 21, 20), ("2024-02-01_00-00-00", 3, 1)]
    for model_id, num_features, num_trees in [
        *model_specs,
        ("2024-03-01_00-00-00", 6, 4),
    ]:
        feature_names = rng.sample(FEATURE_COLUMNS, num_features)
        scalers += [
            (model_id, name, index, 1.0, 2.0)
            for index, name in enumerate(feature_names)
        ]
        # No tree splits on the last feature, and the last tree is a single leaf with value zero.
        trees = [make_random_tree(rng, num_features - 1, 4) for _ in range(num_trees)]
        for tree_id, tree in enumerate(
            [*trees, (Node(-1, 0.0, -1, -1, 0.0, 9.0, 0.0),)]
        ):
            for node_id, node in enumerate(tree):
                feature = "" if node.is_leaf else feature_names[node.input_no]
                nodes.append(
                    (model_id, tree_id, node_id, node.is_leaf, feature, *node[1:])
                )
    return scalers, nodes
