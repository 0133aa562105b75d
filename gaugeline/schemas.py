"""Schema definitions for the library's input tables."""

READING_SCHEMA = "series STRING, ts TIMESTAMP, value BIGINT"
SUMMARY_SCHEMA = "max_value BIGINT, min_value BIGINT, sum_value BIGINT, n BIGINT"
MESSAGE_SCHEMA = (
    "msg_id BIGINT, topic STRING, arrived_at TIMESTAMP, msg_key STRING, payload STRING"
)

TABLE_SCHEMAS = {
    "archive_readings": f"seq BIGINT, {READING_SCHEMA}",
    "live_readings": f"seq BIGINT, {READING_SCHEMA}, arrived_at TIMESTAMP",
    "topic_messages": MESSAGE_SCHEMA,
    "rule_lines": "line_no BIGINT, line STRING",
    "window_rules": "rule_id BIGINT, series STRING, window_size INT, rule STRING, threshold DOUBLE",
    "series_file_lines": "file_path STRING, line_no BIGINT, line STRING",
    "series_specs": (
        "spec_id BIGINT, series STRING, start_time BIGINT, end_time BIGINT, rate DOUBLE, "
        "shape STRING, lo BIGINT, hi BIGINT, period_samples DOUBLE"
    ),
    "range_requests": "request_id BIGINT, series STRING, from_ts TIMESTAMP, to_ts TIMESTAMP",
    "shape_labels": "series STRING, shape STRING, held_out BOOLEAN",
    "fault_labels": "inspection_id BIGINT, series STRING, reading_date DATE, faulty BOOLEAN",
}
