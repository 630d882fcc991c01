"""Collapsing redelivered copies, wherever in a table they are stored."""

from __future__ import annotations

import random
from datetime import datetime

from wordloom.sources import COUNT_TOPIC_SCHEMA, read_table, unique_records


def _write(spark, folder, rows, files):
    spark.createDataFrame(rows, COUNT_TOPIC_SCHEMA).repartition(files).write.parquet(f"{folder}/line_records.parquet")


def _records(seed=9, n=300):
    rnd = random.Random(seed)
    t = datetime(2024, 3, 1)
    return [
        ("lines-input", rnd.randint(0, 3), i, t, rnd.choice([None, b"k"]), rnd.choice([None, b"", b"a b", b"\xff x"]))
        for i in range(n)
    ]


def _collapse(spark, folder):
    table = read_table(spark, folder, "line_records")
    got = unique_records(table, ["key", "value"], copies="copies")
    return sorted((r.partition, r.offset, r.key, r.value, r.copies) for r in got.collect())


def test_copies_across_files(spark, scratch):
    # Made-up records; some are delivered again, a few many times, spread over several files.
    rnd = random.Random(4)
    recs = _records()
    rows = list(recs)
    want = {(r[1], r[2]): [r, 1] for r in recs}
    for r in rnd.sample(recs, 40) + [recs[0]] * 25:
        rows.append(r)
        want[(r[1], r[2])][1] += 1
    rnd.shuffle(rows)
    _write(spark, scratch, rows, 5)
    expected = sorted((r[1], r[2], r[4], r[5], n) for r, n in want.values())
    assert _collapse(spark, scratch) == expected


def test_table_without_copies_is_kept_whole(spark, scratch):
    recs = _records(seed=2, n=120)
    _write(spark, scratch, recs, 3)
    assert _collapse(spark, scratch) == sorted((r[1], r[2], r[4], r[5], 1) for r in recs)



def test_copies_in_one_file_read_by_several_tasks(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from wordloom.sources import TOPIC_SCHEMA

    # Made-up records; every fifth one is stored again near the end of the same file, in another row group.
    recs = _records(seed=6, n=2000)
    rows = recs + recs[::5]
    cols = [f.name for f in TOPIC_SCHEMA.fields if f.name != "headers"]
    table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(cols)})
    pq.write_table(table, f"{scratch}/line_records.parquet", row_group_size=100)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert read_table(spark, scratch, "line_records").rdd.getNumPartitions() > 1
        want = sorted((r[1], r[2], r[4], r[5], 2 if i % 5 == 0 else 1) for i, r in enumerate(recs))
        assert _collapse(spark, scratch) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
