"""Streaming jobs read a table alike whether it is one file or a folder of files."""

from __future__ import annotations

import pytest

from wordloom.plans import streams

JOBS = [streams.word_count, streams.pipe_records, streams.consume_counts, streams.word_count_feed]


@pytest.fixture(scope="module")
def split(spark, sf_small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("split"))
    for name in ("line_records", "count_changelog", "ingest_requests"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_folder_of_files(spark, sf_small, split, job):
    one, several = job(spark, sf_small), job(spark, split)
    assert one.count() > 0
    assert sorted(map(repr, one.collect())) == sorted(map(repr, several.collect()))
