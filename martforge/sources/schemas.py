"""Declared schemas of the source tables, so loads never depend on inference."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """A flat schema from 'name TYPE, ...' with the simple types above (no session needed)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


INTERACTIONS = _schema(
    "interaction_id BIGINT, user_id BIGINT, object_id BIGINT, channel STRING, started_at TIMESTAMP_NTZ, "
    "duration_sec INT, topic STRING, loaded_at TIMESTAMP_NTZ"
)

INTERACTION_ARRIVALS = _schema("arrival_id BIGINT, interaction_id BIGINT, delivered_at TIMESTAMP_NTZ")

_FEATURE_KEY = "user_id BIGINT, object_id BIGINT, report_dt TIMESTAMP_NTZ"

PAIR_FEATURES = {
    "pair_features_main": _schema(
        _FEATURE_KEY + ", week_num INT, meet_cnt INT, call_cnt INT, chat_cnt INT, email_cnt INT, "
        "meet_minutes BIGINT, call_minutes BIGINT, avg_reply_hours DOUBLE"
    ),
    "pair_features_p3": _schema(
        _FEATURE_KEY + ", shared_projects INT, shared_chats INT, joint_tasks INT, doc_edits BIGINT, tie_strength DOUBLE"
    ),
    "pair_features_p4": _schema(
        _FEATURE_KEY + ", calendar_overlaps INT, mentions INT, reactions BIGINT, response_rate DOUBLE"
    ),
    "pair_features_p5": _schema(
        _FEATURE_KEY + ", reports_to INT, same_unit INT, skip_level INT, org_distance BIGINT, affinity_score DOUBLE"
    ),
}

RESPONSES = _schema(
    "response_id BIGINT, response_date STRING, object_id BIGINT, event_form STRING, event_id BIGINT, "
    "event_name STRING, event_start_date STRING, event_finish_date STRING, person_fullname STRING, "
    "person_id BIGINT, comment STRING, general_impression INT, practical_applicability INT, "
    "negative_tags STRING, positive_tags STRING, recomend STRING, likes INT, dislikes INT"
)

COURSES = _schema(
    "object_id BIGINT, catalog STRING, learning_status STRING, object_name STRING, category STRING, "
    "competence STRING, description_block STRING, plus_tag STRING, minus_tag STRING, rating STRING"
)

RESUME_PAYLOADS = _schema("fetch_id BIGINT, resume_id STRING, fetched_at TIMESTAMP_NTZ, payload STRING")

RESUME_LABELS = _schema("resume_id STRING, lang STRING, labeled_at TIMESTAMP_NTZ, labeler STRING")

SEARCH_HITS = _schema(
    "resume_id STRING, owner_id STRING, url STRING, url_w_contacts STRING, vacancy_code BIGINT, "
    "search_status STRING, area_id BIGINT"
)

SOURCE_SCHEMAS = {
    "interactions": INTERACTIONS,
    "interaction_arrivals": INTERACTION_ARRIVALS,
    **PAIR_FEATURES,
    "responses": RESPONSES,
    "courses": COURSES,
    "resume_payloads": RESUME_PAYLOADS,
    "resume_labels": RESUME_LABELS,
    "search_hits": SEARCH_HITS,
}
