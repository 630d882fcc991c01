"""Physical plans: pruned scans, no Python in the word count, few shuffles."""

from __future__ import annotations

from wordloom.plans import words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_reads_only_needed_columns_and_stays_in_the_jvm(spark, sf_small):
    plan = _plan(words.word_count_table(spark, sf_small))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary" in plan
    assert "key:binary" not in plan and "timestamp:timestamp" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_count" in plan


def test_top_words_by_key_limits_before_shuffle(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(words.top_words_by_key(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_tokenizer_runs_once_per_record_after_dedup(spark, odd):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(words.word_count_table(spark, odd))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One shuffle collapses copies, another counts.
    assert plan.count("regexp_extract_all") == 1
    assert plan.count("Exchange") == 2


def test_unread_records_join_each_partition_once(spark, sf_small):
    from wordloom.plans import consumers

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(consumers.resume_from_commits(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    joins = [line for line in plan.splitlines() if "Join" in line]
    # Records meet the commits in one join keyed by topic and partition, the filter inside it.
    records = [line for line in joins if ">= committed_offset" in line]
    assert len(records) == 1 and "partition" in records[0].split("],")[0]
