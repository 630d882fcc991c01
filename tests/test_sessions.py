"""Key activity sessions on hand-made records, including records at the same instant."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from wordloom.plans import topics
from wordloom.sources.topics import COUNT_TOPIC_SCHEMA


def _sessions_by_hand(rows, gap=timedelta(minutes=30)):
    by_key = {}
    for _, _, _, ts, key, _ in {(r[0], r[1], r[2]): r for r in rows}.values():
        if key is not None:
            by_key.setdefault(key.decode(), []).append(ts)
    out = set()
    for key, times in by_key.items():
        times.sort()
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last > gap:
                out.add((key, start, last + gap, n))
                start, n = t, 0
            last, n = t, n + 1
        out.add((key, start, last + gap, n))
    return out


def test_sessions_with_ties_copies_and_null_keys(spark, scratch):
    # Made-up records: bursts at the same instant after long gaps, copies of records, null keys.
    base = datetime(2024, 1, 1, 0, 0, 0)
    rnd = random.Random(5)
    rows = []
    offset = 0
    for key in [b"a", b"b", None]:
        t = base
        for _ in range(40):
            t += timedelta(minutes=rnd.choice([0, 0, 5, 29, 30, 31, 90]))
            for _ in range(rnd.choice([1, 1, 3])):
                rows.append(("lines-input", rnd.randint(0, 1), offset, t, key, b"x"))
                offset += 1
    rows += rows[:20]
    rnd.shuffle(rows)
    path = f"{scratch}/line_records.parquet"
    spark.createDataFrame(rows, COUNT_TOPIC_SCHEMA).repartition(4).write.parquet(path)
    got = {
        (r.key, r.session_start, r.session_end, r.records)
        for r in topics.key_activity_sessions(spark, scratch).collect()
    }
    assert got == _sessions_by_hand(rows)
