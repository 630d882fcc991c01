"""Learned models of the input lines: word vectors, key topics, key clusters, word forecasts.

Features are built with Spark aggregations (counts per key and word), so a
hot key adds rows to a shuffle rather than a long list to one task; topics
and clusters are fitted with Spark MLlib.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import IDF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.functions import decode_utf8, word_tokens
from wordloom.llm.rows import freed_shuffles
from wordloom.operators.counts import count_by
from wordloom.plans.words import line_words, lines
from wordloom.session import checkpoint_root, new_work_dir

VECTOR_SIZE = 50
REACH = 5  # words this near to each other count as neighbours
FREQUENT = 100_000  # a word is frequent if it makes up one in so many neighbours, so there are never more such words
PLACES = 1 << 18  # size of the hashed word-count vectors of topics and clusters
TOPICS = 8
CLUSTERS = 8
SEED = 7


def word_vectors(tokens: DataFrame, size: int = VECTOR_SIZE, reach: int = REACH) -> DataFrame:
    """A dense vector for every word in the ``tokens`` arrays, from the words up to ``reach`` places away.

    Each neighbour counts by how much more often it stands near the word than
    chance would have it (positive pointwise mutual information).  The wide
    rows of these weights are folded into ``size`` numbers by random signs
    taken from the neighbour's hash, which keeps angles between words roughly
    as they are.  A word without such neighbours gets zeros.
    """
    n = F.size("tokens")

    def pairs(distance: int):
        length = F.greatest(n - distance, F.lit(0))
        return F.zip_with(F.slice("tokens", 1, length), F.slice("tokens", distance + 1, length), lambda a, b: F.struct(a.alias("word"), b.alias("near")))

    alone = F.transform("tokens", lambda a: F.struct(a.alias("word"), F.lit(None).cast("string").alias("near")))
    found = tokens.where(n > 0).select(F.inline(F.concat(alone, *(pairs(d) for d in range(1, reach + 1)))))
    # Nearness has no direction, so a pair is counted in one order only.
    found = found.select(F.least("word", "near").alias("word"), F.when(F.col("near").isNotNull(), F.greatest("word", "near")).alias("near"))
    spark = tokens.sparkSession
    # Stored in columns, where a word that recurs takes few bytes: pairs far outnumber everything else here.
    path = f"{new_work_dir(spark, 'word-pairs')}/pairs"
    with freed_shuffles(spark):
        count_by(found, "word", "near", name="n").write.parquet(path)
    counted = spark.read.parquet(path)

    same = F.col("word") == F.col("near")
    both = counted.where(F.col("near").isNotNull()).withColumn("n", F.when(same, 2 * F.col("n")).otherwise(F.col("n")))
    ends = both.select(F.explode(F.array_distinct(F.array("word", "near"))).alias("word"), "n")
    totals = ends.groupBy("word").agg(F.sum("n").alias("total")).checkpoint()
    everything = totals.agg(F.sum("total").cast("double")).scalar()
    weighed = _with_totals(both, totals, everything)
    weight = F.log(F.col("n") / F.col("total") * everything / F.col("near_total"))
    weighed = weighed.select("word", "near", weight.alias("weight")).where("weight > 0")
    one, other = (F.struct(F.col(a).alias("word"), "weight", F.xxhash64(b).alias("signs")) for a, b in (("word", "near"), ("near", "word")))
    weighed = weighed.select(F.inline(F.when(same, F.array(one)).otherwise(F.array(one, other))))
    every = counted.where(F.col("near").isNull()).select("word", F.lit(0.0).alias("weight"), F.lit(0).cast("long").alias("signs"))
    sign = [F.when(F.getbit("signs", F.lit(i)) == 1, F.col("weight")).otherwise(-F.col("weight")) for i in range(size)]
    return weighed.unionByName(every).groupBy("word").agg(F.array(*(F.sum(x) for x in sign)).alias("vector"))


def _with_totals(pairs: DataFrame, totals: DataFrame, everything: Column) -> DataFrame:
    """Add ``total`` and ``near_total``, the totals of a pair's words.

    The few frequent words are looked up where the pairs are; only pairs with another word are shuffled.
    """
    near = totals.select(F.col("word").alias("near"), F.col("total").alias("near_total"))
    frequent = totals.where(F.col("total") * FREQUENT >= everything)
    frequent_near = frequent.select(F.col("word").alias("near"), F.col("total").alias("near_total"))
    found = pairs.join(F.broadcast(frequent), "word", "left").join(F.broadcast(frequent_near), "near", "left")
    known = F.col("total").isNotNull() & F.col("near_total").isNotNull()
    rest = found.where(~known).drop("total", "near_total").join(totals, "word").join(near, "near")
    return found.where(known).unionByName(rest)


def word_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A dense vector per word from the words around it in input lines."""
    t = F.filter(word_tokens("value"), lambda x: x != "")
    return word_vectors(lines(spark, folder, "value").select(t.alias("tokens")))


def key_term_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """(key, features): each non-null key's word counts as a sparse vector.

    A word's place in the vector is its hash, so every word counts and no
    vocabulary has to be ranked; few words share a place.  A key's row holds
    at most one entry per place.
    """
    toks = line_words(spark, folder, "key").where(F.col("key").isNotNull() & (F.col("word") != ""))
    place = F.pmod(F.xxhash64("word"), F.lit(PLACES)).cast("int")
    counts = count_by(toks.select(decode_utf8("key").alias("key"), place.alias("place")), "key", "place", name="n")
    entries = counts.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", F.col("n").cast("double").alias("n")))).alias("e"))
    sparse = F.struct(
        F.lit(0).cast("tinyint").alias("type"), F.lit(PLACES).alias("size"),
        F.col("e.place").alias("indices"), F.col("e.n").alias("values"),
    )
    # Stored in the layout of ML vectors and read back as such, which needs no Python code per row.
    path = f"{new_work_dir(spark, 'key-vectors')}/vectors"
    entries.select("key", sparse.alias("features")).write.parquet(path)
    return spark.read.schema(T.StructType([T.StructField("key", T.StringType()), T.StructField("features", VectorUDT())])).parquet(path)


def key_topic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's mixture of topics from an LDA model fitted on the keys' word counts."""
    vecs = key_term_vectors(spark, folder).cache()
    k = max(2, min(TOPICS, vecs.count()))
    # Every key takes part in every iteration.
    model = LDA(k=k, maxIter=20, seed=SEED, optimizer="online", subsamplingRate=1.0, featuresCol="features").fit(vecs)
    out = model.transform(vecs).select("key", vector_to_array("topicDistribution").alias("topics"))
    return out.select("key", "topics", F.expr("array_position(topics, array_max(topics)) - 1").cast("int").alias("top_topic"))


def key_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Keys grouped by k-means over their L2-normalised TF-IDF word vectors."""
    vecs = key_term_vectors(spark, folder)
    tfidf = IDF(inputCol="features", outputCol="tfidf").fit(vecs).transform(vecs)
    unit = Normalizer(inputCol="tfidf", outputCol="unit").transform(tfidf).cache()
    k = max(2, min(CLUSTERS, unit.count()))
    model = KMeans(k=k, seed=SEED, featuresCol="unit", predictionCol="cluster").fit(unit)
    return model.transform(unit).select("key", F.col("cluster").cast("int").alias("cluster"))


def word_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's count on the day after the data, from a least-squares trend of its daily counts.

    Days without the word count as zero.  The fit needs only per-word sums
    over the days the word occurs (sum of counts and of day index times
    count); the sums over all days follow from their number, so no word is
    paired with every day.
    """
    toks = line_words(spark, folder, "timestamp").select(F.to_date("timestamp").alias("day"), "word")
    # The (day, word) counts are far smaller than the log; written once to the shared checkpoint
    # folder, they give both the span of days and the fit without tokenizing the log again.
    checkpoint_root(spark)
    daily = count_by(toks, "day", "word", name="n").checkpoint()
    d0, d1 = daily.agg(F.min("day"), F.max("day")).first()
    days = (F.datediff(F.lit(d1), F.lit(d0)) + 1).cast("double")
    x = F.datediff(F.col("day"), F.lit(d0)).cast("double")
    sums = daily.groupBy("word").agg(F.sum("n").cast("double").alias("sy"), F.sum(x * F.col("n")).alias("sxy"))
    sx = days * (days - 1) / 2
    sxx = (days - 1) * days * (2 * days - 1) / 6
    denom = days * sxx - sx * sx
    slope = F.when(denom > 0, (days * F.col("sxy") - sx * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * sx) / days
    fit = sums.select("word", slope.alias("slope"), intercept.alias("intercept"), (F.col("sy") / days).alias("mean_daily"))
    return fit.select(
        "word",
        F.date_add(F.lit(d0), days.cast("int")).alias("forecast_day"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * days).alias("forecast"),
        "mean_daily",
        "slope",
    )
