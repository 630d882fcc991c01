"""Every job with a reference SQL statement matches DuckDB on the small and the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck_connection
from wordloom.plans import applications, changelogs, consumers, corrections, history, ingest, lines, tables, topics, words

JOBS = [
    (words, "word_count_table", "WORD_COUNT_SQL"),
    (words, "top_words", "TOP_WORDS_SQL"),
    (words, "top_words_by_key", "TOP_WORDS_BY_KEY_SQL"),
    (words, "word_count_by_key", "WORD_COUNT_BY_KEY_SQL"),
    (words, "key_line_stats", "KEY_LINE_STATS_SQL"),
    (words, "bigram_count", "BIGRAM_COUNT_SQL"),
    (words, "word_first_last_seen", "WORD_FIRST_LAST_SEEN_SQL"),
    (words, "vocabulary_growth_daily", "VOCABULARY_GROWTH_DAILY_SQL"),
    (words, "word_count_daily", "WORD_COUNT_DAILY_SQL"),
    (words, "case_forms_per_word", "CASE_FORMS_PER_WORD_SQL"),
    (words, "key_word_associations", "KEY_WORD_ASSOCIATIONS_SQL"),
    (words, "trending_words_hourly", "TRENDING_WORDS_HOURLY_SQL"),
    (words, "tokenize_values", "TOKENIZE_VALUES_SQL"),
    (words, "empty_token_records", "EMPTY_TOKEN_RECORDS_SQL"),
    (words, "encode_counts", "ENCODE_COUNTS_SQL"),
    (words, "changelog_per_record", "CHANGELOG_PER_RECORD_SQL"),
    (words, "changelog_coalesced", "CHANGELOG_COALESCED_SQL"),
    (topics, "pipe_records", "PIPE_RECORDS_SQL"),
    (topics, "line_split", "LINE_SPLIT_SQL"),
    (topics, "split_value_lines", "SPLIT_VALUE_LINES_SQL"),
    (topics, "dedup_redelivered_records", "DEDUP_REDELIVERED_RECORDS_SQL"),
    (topics, "quarantine_bad_records", "QUARANTINE_BAD_RECORDS_SQL"),
    (topics, "records_per_partition_hourly", "RECORDS_PER_PARTITION_HOURLY_SQL"),
    (topics, "count_by_record_key", "COUNT_BY_RECORD_KEY_SQL"),
    (topics, "key_variant_report", "KEY_VARIANT_REPORT_SQL"),
    (topics, "late_record_report", "LATE_RECORD_REPORT_SQL"),
    (topics, "anomalous_key_hours", "ANOMALOUS_KEY_HOURS_SQL"),
    (topics, "key_activity_sessions", "KEY_ACTIVITY_SESSIONS_SQL"),
    (changelogs, "consume_counts", "CONSUME_COUNTS_SQL"),
    (changelogs, "count_table_from_changelog", "COUNT_TABLE_FROM_CHANGELOG_SQL"),
    (changelogs, "changelog_regressions", "CHANGELOG_REGRESSIONS_SQL"),
    (changelogs, "expand_changelog_gaps", "EXPAND_CHANGELOG_GAPS_SQL"),
    (changelogs, "changelog_compaction", "CHANGELOG_COMPACTION_SQL"),
    (changelogs, "quarantine_bad_count_updates", "QUARANTINE_BAD_COUNT_UPDATES_SQL"),
    (consumers, "consumer_lag", "CONSUMER_LAG_SQL"),
    (consumers, "commit_rewinds", "COMMIT_REWINDS_SQL"),
    (consumers, "resume_from_commits", "RESUME_FROM_COMMITS_SQL"),
    (consumers, "offset_gap_report", "OFFSET_GAP_REPORT_SQL"),
    (consumers, "partition_balance", "PARTITION_BALANCE_SQL"),
    (consumers, "commit_progress", "COMMIT_PROGRESS_SQL"),
    (ingest, "ingest_lines", "INGEST_LINES_SQL"),
    (ingest, "ingest_word_count", "INGEST_WORD_COUNT_SQL"),
    (ingest, "ingest_daily_volume", "INGEST_DAILY_VOLUME_SQL"),
    (ingest, "word_count_feed", "WORD_COUNT_FEED_SQL"),
    (tables, "count_table_upsert", "COUNT_TABLE_UPSERT_SQL"),
    (lines, "merged_topic", "MERGED_TOPIC_SQL"),
    (lines, "search_index", "SEARCH_INDEX_SQL"),
    (lines, "line_surprise", "LINE_SURPRISE_SQL"),
    (consumers, "consumer_progress", "CONSUMER_PROGRESS_SQL"),
    (ingest, "ingest_delivery_audit", "INGEST_DELIVERY_AUDIT_SQL"),
    (changelogs, "count_topic_audit", "COUNT_TOPIC_AUDIT_SQL"),
    (history, "count_history", "COUNT_HISTORY_SQL"),
    (corrections, "daily_count_corrections", "DAILY_COUNT_CORRECTIONS_SQL"),
    (corrections, "overcounted_words", "OVERCOUNTED_WORDS_SQL"),
    (corrections, "spelling_suggestions", "SPELLING_SUGGESTIONS_SQL"),
    (applications, "word_count_topic", "WORD_COUNT_TOPIC_SQL"),
    (applications, "line_split_topic", "LINE_SPLIT_TOPIC_SQL"),
    (applications, "application_runs", "APPLICATION_RUNS_SQL"),
]


@pytest.fixture(scope="module", params=["sf_small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("module,job,sql", JOBS, ids=[j[1] for j in JOBS])
def test_job_matches_sql(spark, folder, module, job, sql):
    con = duck_connection(folder)
    assert_same(getattr(module, job)(spark, folder), con, getattr(module, sql))


STREAM_JOBS = [
    ("pipe_records", topics.PIPE_RECORDS_SQL),
    ("line_split", topics.LINE_SPLIT_SQL),
    ("consume_counts", changelogs.CONSUME_COUNTS_SQL),
    ("word_count_feed", ingest.WORD_COUNT_FEED_SQL),
    ("word_count", words.WORD_COUNT_SQL),
    ("peek_token_metrics", words.PEEK_TOKEN_METRICS_SQL),
    ("windowed_word_count_hourly", words.WINDOWED_WORD_COUNT_HOURLY_SQL),
    ("sliding_word_count", words.SLIDING_WORD_COUNT_SQL),
    ("streaming_dedup_records", words.STREAMING_DEDUP_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_JOBS, ids=[j[0] for j in STREAM_JOBS])
def test_stream_job_matches_sql(spark, folder, job, sql):
    from wordloom.plans import streams

    assert_same(getattr(streams, job)(spark, folder), duck_connection(folder), sql)
