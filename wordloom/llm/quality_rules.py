"""Quality rules: fixed limits, and robust outliers among documents of one language and source.

Each text is described by a vector of transformed statistics.  Per language
and source, the minimum covariance determinant method finds the mean and
covariance of the tightest part of the vectors, so that bad texts do not
widen the norm they are judged by.  The fewer vectors a source has, the more
its norm is drawn towards that of its language.  Texts whose Mahalanobis
distance from it is extreme are rejected.  Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.rows import carry, let, restore
from wordloom.session import checkpoint_root

SPACE = r"[ \t-\r]+"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
#: Share of vectors that the norm is fitted to, and times that this part may be chosen anew before it must have settled.
CORE, MOST_STEPS = 0.75, 200
#: Covariance of the core of a four-dimensional normal distribution is too small by this factor:
#: CORE / P(chi-square with 6 degrees of freedom <= its 75 % point with 4).
WIDEN = 1.487
#: Least standard deviations: smaller differences never make an outlier, even in a uniform source.
LEAST_SPREAD = (0.08, 0.05, 0.20, 0.15)
#: Squared distance above which a text is rejected; normal vectors pass it once in over a million times.
CUTOFF = 36.0
#: Distinct vectors with which a source's own fit counts as much in its norm as that of its language.
EVEN_VECTORS = 200
#: Falls of a determinant's logarithm that may come from rounding alone.
ROUNDING = 1e-9
#: Norms that are copied to every task, at about 150 bytes each; more than these are joined by a shuffle.
COPIED_NORMS = 100_000
DIMS = range(len(LEAST_SPREAD))
MOMENTS = [*(f"m{i}" for i in DIMS), *(f"c{i}{j}" for j in DIMS for i in range(j + 1))]


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""

    def covered(marked: Column) -> Column:
        same = lambda i, x: F.coalesce(F.get(marked, i)["h"] == x["h"], F.lit(False))
        twice = F.filter(marked, lambda x, i: same(i - 1, x) | same(i + 1, x))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    def count(hashes: Column) -> Column:
        marked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(marked, covered))

    windows = let(words, lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(let(windows, count))


def statistics(text: Column) -> Column:
    """Struct of the STATISTICS of a text, all long; null counts as empty.

    Words are split at ASCII white space.  ``word_chars`` are characters in
    words, ``n_symbols`` those of ``#*$%&|<>``.  ``n_lines`` are lines with a
    word, ``n_dup_lines`` those equal to an earlier one.
    """
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
        counts = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d")))
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "lines": counts,
            "n_repeat_words": _repeat_words(words),
        }
        return F.struct(*(v.alias(k) for k, v in values.items()))

    def flat(s: Column) -> Column:
        lines = {"n_lines": s["lines"]["n"], "n_dup_lines": s["lines"]["n"] - s["lines"]["d"]}
        return F.struct(*((lines[k] if k in lines else s[k]).cast("long").alias(k) for k in STATISTICS))

    return let(let(F.array_remove(F.split(text, SPACE), ""), of_words), flat)


def _vector(s: dict[str, Column]) -> list[Column]:
    """Logarithm of the mean word length, and square roots of the shares of symbols, repeated lines and repeated words."""
    share = lambda a, b: F.sqrt(s[a] / F.greatest(s[b], F.lit(1)))
    return [F.log(F.greatest(s["word_chars"], F.lit(1)) / F.greatest(s["n_words"], F.lit(1))), share("n_symbols", "word_chars"), share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words")]


def _total(columns) -> Column:
    return reduce(lambda a, b: a + b, columns)


def _factor(fits: DataFrame) -> DataFrame:
    """Add the Cholesky factor l<i><j> of the covariances c<i><j>."""
    for i in DIMS:
        for j in range(i + 1):
            rest = F.col(f"c{j}{i}") - _total([F.lit(0.0), *(F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j))])
            fits = fits.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return fits


def _distance() -> Column:
    """Squared Mahalanobis distance of x0, x1, ... from m0, m1, ... by forward substitution."""

    def solve(i: int, solved: list[Column]) -> Column:
        if i == len(LEAST_SPREAD):
            return _total([y * y for y in solved])
        value = (F.col(f"x{i}") - F.col(f"m{i}") - _total([F.lit(0.0), *(F.col(f"l{i}{k}") * y for k, y in enumerate(solved))])) / F.col(f"l{i}{i}")
        return let(value, lambda y: solve(i + 1, [*solved, y]))

    return solve(0, [])


def _copied(norms: DataFrame, n: int) -> DataFrame:
    """Norms as one side of a join: copied to every task if there are few, so that the vectors of a large one stay spread."""
    return F.broadcast(norms) if n <= COPIED_NORMS else norms


def norms(vectors: DataFrame) -> DataFrame:
    """Mean m<i>, covariance c<i><j> and its Cholesky factor l<i><j> of the core of the vectors (norm, x0, x1, ...) of each norm.

    The core is chosen anew until the determinant of its covariance falls no
    more; norms that have settled take no part in further steps.
    """
    scale = lambda i: F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(LEAST_SPREAD[i]))
    fits = vectors.groupBy("norm").agg(*(F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75]).alias(f"q{i}") for i in DIMS))
    diagonal = {f"l{i}{j}": scale(i) if i == j else F.lit(0.0) for i in DIMS for j in range(i + 1)}
    moving = fits.select("norm", *(F.col(f"q{i}")[1].alias(f"m{i}") for i in DIMS), *(c.alias(n) for n, c in diagonal.items()), F.lit(float("inf")).alias("size")).checkpoint()
    n = moving.count()
    spread = lambda i, j: F.covar_pop(f"x{i}", f"x{j}") * WIDEN + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)
    moments = [*(F.avg(f"x{i}") for i in DIMS), *(spread(i, j) for j in DIMS for i in range(j + 1))]
    settled = None
    for _ in range(MOST_STEPS):
        placed = vectors.join(_copied(moving, n), "norm").select("norm", "size", *(f"x{i}" for i in DIMS), _distance().alias("d"))
        edges = placed.groupBy("norm").agg(F.percentile_approx("d", CORE).alias("edge"))
        core = placed.join(_copied(edges, n), "norm").where("d <= edge").groupBy("norm")
        fits = _factor(core.agg(F.first("size").alias("before"), *(c.alias(n) for n, c in zip(MOMENTS, moments))))
        fits = fits.withColumn("size", _total([F.log(f"l{i}{i}") for i in DIMS])).checkpoint()
        falls = F.col("size") < F.col("before") - ROUNDING
        done = fits.where(~falls).drop("before", "size")
        settled = done if settled is None else settled.unionByName(done).checkpoint()
        moving = fits.where(falls).drop("before", *MOMENTS[len(DIMS) :])
        if moving.isEmpty():
            return settled
    raise RuntimeError(f"the core of {moving.count()} norms has not settled in {MOST_STEPS} steps")


def source_norms(vectors: DataFrame) -> DataFrame:
    """Norm of each language and source of the distinct vectors (lang, source, x0, x1, ...).

    Mean and covariance are averages of those of the source and those of its
    whole language.  The source's weight grows steadily with its number of
    vectors, so a few bad texts cannot set the norm they are judged by.
    """
    places = [f"x{i}" for i in DIMS]
    own, whole = F.to_json(F.struct("lang", "source")).alias("norm"), F.to_json(F.struct("lang")).alias("norm")
    fits = norms(vectors.select(own, *places).unionByName(vectors.select(whole, *places).distinct()).checkpoint()).select("norm", *MOMENTS)
    groups = vectors.groupBy("lang", "source").agg((F.count("*") / (F.count("*") + EVEN_VECTORS)).alias("weight"))
    both = groups.withColumn("norm", own).join(fits, "norm").drop("norm").withColumn("norm", whole)
    both = both.join(fits.select("norm", *(F.col(c).alias(f"whole_{c}") for c in MOMENTS)), "norm")
    blend = lambda c: F.col("weight") * F.col(c) + (1 - F.col("weight")) * F.col(f"whole_{c}")
    return _factor(both.select("lang", "source", *(blend(c).alias(c) for c in MOMENTS))).drop(*MOMENTS[len(DIMS) :]).checkpoint()


def judge(described: DataFrame, lang: str = "lang", source: str = "source", min_words: int = 50, repeat_percent: int = 50, cutoff: float = CUTOFF) -> DataFrame:
    """Add base_failed, distance and kept to rows that hold the STATISTICS as columns.

    A row fails the base rule with fewer than ``min_words`` words or with more
    than ``repeat_percent`` of them in repeated windows; its distance is null.
    Other rows are kept if their squared distance from the norm of their
    language and source is at most ``cutoff``.  Equal vectors count once in a
    norm, so copies cannot shift it.  A null language or source counts as an
    empty one.  The input is read more than once: pass a checkpointed or
    stored table.  Columns of the result's names are replaced.
    """
    checkpoint_root(described.sparkSession)
    s = {k: F.col(k) for k in STATISTICS}
    failed = (s["n_words"] < min_words) | (100 * s["n_repeat_words"] > repeat_percent * s["n_words"])
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = carry(described, failed=failed, lang=name(lang), source=name(source), **{f"x{i}": x for i, x in enumerate(_vector(s))})
    vectors = rows.where("NOT failed").select("lang", "source", *(f"x{i}" for i in DIMS)).distinct()
    found = source_norms(vectors.checkpoint())
    placed = rows.join(_copied(found, found.count()), ["lang", "source"], "left")
    distance = F.when(~F.col("failed"), _distance())
    placed = placed.select("row", "failed", distance.alias("distance"))
    return restore(placed, base_failed=F.col("failed"), distance=F.col("distance"), kept=~F.col("failed") & (F.col("distance") <= cutoff))


def rejected_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", lang: str = "lang", source: str = "source") -> DataFrame:
    """Distinct (doc_id, digest of the text) of rows that the rules reject."""
    columns = {"doc": F.col(doc_id), "digest": F.xxhash64(text), "lang": F.col(lang), "source": F.col(source)}
    described = docs.select(*(c.alias(n) for n, c in columns.items()), statistics(F.col(text)).alias("s"))
    checkpoint_root(docs.sparkSession)
    described = described.select(*columns, *(F.col("s")[k].alias(k) for k in STATISTICS)).checkpoint()
    return judge(described).where("NOT kept").select("doc", "digest").distinct()


def keep_good(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", lang: str = "lang", source: str = "source") -> DataFrame:
    """Rows of ``docs`` that the rules keep, unchanged; repeated rows share one verdict."""
    bad = rejected_texts(docs, text, doc_id, lang, source)
    rows = carry(docs, doc=F.col(doc_id), digest=F.xxhash64(text))
    return restore(rows.join(bad, rows["doc"].eqNullSafe(bad["doc"]) & (rows["digest"] == bad["digest"]), "left_anti"))
