"""wordloom: word counting and topic analytics on Spark.

Records of a partitioned, append-only message log (topic, partition,
offset, timestamp, key bytes, value bytes) are read as Spark DataFrames,
batch or streaming.  Lines are decoded, lower-cased and split into words;
words are counted exactly, their running totals are published as
cumulative updates, and the same transforms serve backfills and live
streams.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
