"""Sources and sinks: topic folders read as tables or streams, and topic writers."""

from wordloom.sources.topics import (
    COMMITS_SCHEMA,
    COUNT_TOPIC_SCHEMA,
    INGEST_SCHEMA,
    RECORD_KEY,
    TOPIC_SCHEMA,
    distinct_records,
    encoded_updates,
    ingest_records,
    ordered_updates,
    read_count_updates,
    read_table,
    read_topic_stream,
    unique_records,
    write_batch_updates,
    write_count_updates,
    write_quarantine,
    write_records,
)

__all__ = [
    "COMMITS_SCHEMA",
    "COUNT_TOPIC_SCHEMA",
    "INGEST_SCHEMA",
    "RECORD_KEY",
    "TOPIC_SCHEMA",
    "distinct_records",
    "encoded_updates",
    "ingest_records",
    "ordered_updates",
    "read_count_updates",
    "read_table",
    "read_topic_stream",
    "unique_records",
    "write_batch_updates",
    "write_count_updates",
    "write_quarantine",
    "write_records",
]
