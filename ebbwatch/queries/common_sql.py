"""Common table expressions (CTEs) shared by the queries' DuckDB reference SQL."""

from ebbwatch.schemas import FEATURE_COLUMNS

FEATURE_LIST = ", ".join(FEATURE_COLUMNS)


def build_statement(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by a final SELECT."""
    *ctes, select = (part.strip() for part in parts)
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


PARSED_CTES = r"""
zoned AS (
    SELECT *, regexp_extract(event_time, '(Z|[+-]\d\d:\d\d)$') AS zone FROM app_events
),
parsed AS (
    SELECT * EXCLUDE (zone) REPLACE (
        CASE WHEN regexp_full_match(
            event_time,
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                || '(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))?)?')
        THEN TRY_CAST(left(event_time, length(event_time) - length(zone)) AS TIMESTAMP)
            - to_minutes(coalesce(
                60 * TRY_CAST(zone[1:3] AS INT) + TRY_CAST(zone[1] || zone[5:6] AS INT), 0))
        END AS event_time)
    FROM zoned
)
"""

# Validation predicate and the seven normalised columns for rows of ``parsed``.
IS_VALID = """
    user_id IS NOT NULL AND event_type IS NOT NULL AND session_id <> -1
    AND event_time BETWEEN TIMESTAMP '2018-01-01' AND TIMESTAMP '2030-12-31'
"""
NORMALISED_COLUMNS = """
    user_id, event_time, event_type, session_id, coalesce(country, 'unknown') AS country,
    coalesce(device_type, 'unknown') AS device_type,
    coalesce(lower(paying) = 'true', false) AS paying
"""


def build_cleaning_ctes(source: str = "parsed", key: str = "user_id") -> str:
    """Build the ``clean``, ``timed`` and ``week`` CTEs over parsed events.

    ``timed`` adds the ``install_time`` and ``day_no`` columns.
    """
    return f"""
clean AS (
    SELECT DISTINCT {key.removesuffix("user_id")} {NORMALISED_COLUMNS}
    FROM {source} WHERE {IS_VALID}
),
timed AS (
    SELECT *, date_diff('microsecond', install_time, event_time) // 86400000000 AS day_no
    FROM (SELECT *, min(event_time) OVER (PARTITION BY {key}) AS install_time FROM clean)
),
week AS (SELECT * FROM timed WHERE day_no <= 7)
"""


CLEAN_CTES = f"{PARSED_CTES}, {build_cleaning_ctes()}"

LABEL_CTES = """
labelled AS (
    SELECT user_id, install_time, (NOT bool_or(day_no BETWEEN 30 AND 90))::INT AS churn,
        install_time::DATE <= DATE '2025-06-30' - 91 AS is_settled
    FROM timed GROUP BY user_id, install_time
)
"""


def build_feature_ctes(source: str = "week", key: str = "user_id") -> str:
    """Build CTEs that compute ``features`` from clean first-week events with ``install_time``."""
    return f"""
week_sessions AS (
    SELECT {key}, install_time, session_id, min(event_time) AS started,
        date_diff('microsecond', min(event_time), max(event_time)) AS micros,
        count(DISTINCT event_type) AS types
    FROM {source} GROUP BY {key}, install_time, session_id
),
session_totals AS (
    SELECT {key}, count(*) AS sessions, sum(types)::BIGINT AS session_types,
        sum(micros)::BIGINT / 6e7 AS total_min, max(micros) / 6e7 AS longest_min,
        coalesce(max(date_diff('microsecond', install_time, started)) FILTER (place = 2) / 6e7, 0)
            AS return_min,
        coalesce(
            sum(date_diff('microsecond', previous, started))::BIGINT / 6e7 / count(previous), 0)
            AS gap_min,
        coalesce(max(started::DATE - previous::DATE), 0)::INT AS gap_days
    FROM (
        SELECT *, row_number() OVER in_order AS place, lag(started) OVER in_order AS previous
        FROM week_sessions WINDOW in_order AS (PARTITION BY {key} ORDER BY started, session_id)
    )
    GROUP BY {key}
),
event_totals AS (
    SELECT {key}, install_time, count(*) AS n, count(DISTINCT event_type) AS types,
        count(DISTINCT event_time::DATE) AS dates, count(*) FILTER (paying) AS paid,
        count(*) FILTER (event_type IN ('session_start', 'whats_new_screen_shown',
            'forecast_tab_shown', 'radar_tab_shown', 'splash_screen_started')) AS core,
        bool_or(event_type = 'notification_permission_allowed') AS allowed,
        count(DISTINCT event_time::DATE) FILTER (event_type IN ('notification_received',
            'notification_opened', 'notification_permission_allowed')) AS notified_dates
    FROM {source} GROUP BY {key}, install_time
),
features AS (
    SELECT {key}, install_time, n AS total_events_7d, types AS distinct_event_types_7d,
        sessions AS total_sessions_7d, dates AS active_days_7d,
        n / sessions AS avg_events_per_session_7d, n / dates AS events_per_active_day,
        paid / n AS paying_user, return_min AS time_to_first_session_min,
        gap_min AS time_between_sessions_avg_min, core AS core_event_interaction_count_7d,
        total_min / sessions AS session_duration_mean_min, longest_min AS session_duration_max_min,
        total_min AS session_duration_total_min, allowed::INT AS notifications_enabled,
        (paid > 0)::INT AS early_monetization,
        session_types / sessions AS distinct_events_per_session,
        notified_dates AS days_with_notifications, gap_days AS max_gap_days,
        n / dates AS event_density, core / n AS core_event_ratio,
        CASE WHEN paid > 0 THEN return_min ELSE -1 END AS monetization_latency
    FROM event_totals JOIN session_totals USING ({key})
)
"""


def latest_user_rows_cte(table: str) -> str:
    """Build a ``users`` CTE with each user's latest feature row, by ``run_id``."""
    return f"""
users AS (SELECT * FROM {table} QUALIFY run_id = max(run_id) OVER (PARTITION BY user_id))
"""


def latest_run_cte(table: str) -> str:
    """Build a ``users`` CTE with the rows from a feature table's latest run."""
    return f"users AS (SELECT * FROM {table} WHERE run_id = (SELECT max(run_id) FROM {table}))"


def unpivot_subquery(
    source: str, key: str = "user_id", columns: tuple[str, ...] = FEATURE_COLUMNS
) -> str:
    """Build a subquery that unpivots ``columns`` into ``(key, feature_no, feature, value)`` rows."""
    return f"""(
    SELECT {key}, unnest(range({len(columns)}))::INT AS feature_no,
        unnest({list(columns)}) AS feature,
        unnest([{", ".join(columns)}]::DOUBLE[]) AS value
    FROM {source}
)"""


def scoring_ctes(
    source: str = "users", key: str = "user_id", every_model: bool = False
) -> str:
    """Build the ``leaves`` (leaf reached in each tree) and ``scores`` CTEs for feature rows.

    Uses the latest model, or all models if ``every_model`` is set.
    """
    model_filter = (
        "true"
        if every_model
        else "model_id = (SELECT max(model_id) FROM model_scalers)"
    )
    return f"""
inputs AS MATERIALIZED (
    SELECT {key}, model_id, feature, (value - center) / spread AS standardised
    FROM {unpivot_subquery(source, key)} JOIN model_scalers USING (feature) WHERE {model_filter}
),
walk AS (
    SELECT {key}, model_id, tree_no, node_no
    FROM (SELECT DISTINCT {key}, model_id FROM inputs) JOIN model_nodes USING (model_id)
    WHERE node_no = 0
    UNION ALL
    SELECT {key}, model_id, tree_no, if(standardised <= threshold, left_no, right_no)
    FROM walk JOIN model_nodes USING (model_id, tree_no, node_no)
        JOIN inputs USING ({key}, model_id, feature)
),
leaves AS (
    SELECT {key}, model_id, tree_no, leaf_value
    FROM walk JOIN model_nodes USING (model_id, tree_no, node_no) WHERE is_leaf
),
scores AS (
    SELECT *, 1 / (1 + exp(-log_odds)) AS churn_probability,
        (churn_probability >= 0.7::DOUBLE)::INT AS churn_label
    FROM {source} JOIN (
        SELECT {key}, model_id, sum(leaf_value) AS log_odds FROM leaves GROUP BY {key}, model_id
    ) USING ({key})
)
"""
