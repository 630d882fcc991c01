"""Count-topic sink: encoded updates read back whole and in increasing order per word."""

from __future__ import annotations

import glob
import random

import pyarrow.parquet as pq

from wordloom.functions import decode_long, decode_utf8
from wordloom.sources import write_count_updates


def test_count_updates_round_trip_in_order_with_a_hot_word(spark, scratch):
    updates = [("hot", i) for i in range(1, 3001)] + [(w, i) for w in ["a", "b", "", "é"] for i in range(1, 4)]
    random.Random(1).shuffle(updates)
    path = f"{scratch}/updates"
    write_count_updates(spark.createDataFrame(updates, "word string, count long").repartition(4), path)
    back = spark.read.parquet(path).select(decode_utf8("key").alias("w"), decode_long("value").alias("c"))
    assert sorted((r.w, r.c) for r in back.collect()) == sorted(updates)
    seen = {}
    for f in sorted(glob.glob(f"{path}/part-*.parquet")):
        t = pq.read_table(f).to_pydict()
        for k, v in zip(t["key"], t["value"]):
            w, c = k.decode(), int.from_bytes(v, "big", signed=True)
            assert c > seen.get(w, 0)
            seen[w] = c
