"""Quality rules with robust multivariate outliers, in DataFrame operations alone.

Fixed rules reject very short and very repetitive texts. For the rest, each group (language and
source) gets a minimum-covariance-determinant estimate of centre and covariance of a vector of
transformed text statistics: start from several points of the group (its quartiles), repeatedly
re-estimate from the ``SHARE`` of rows with the smallest Mahalanobis distance, and keep the start whose
covariance ends with the smallest determinant. So up to a third of a group may be junk. A text is
rejected if its squared distance from that estimate exceeds ``CUTOFF``.

A few rows say little about their group, and most of them may be junk. So all rows are fitted first, then
each language, then each group, and every estimate is drawn towards the wider one, which weighs as much
as ``WIDER_ROWS`` rows: small groups are judged like their language, large ones by themselves.

Only aggregates leave a task: a group that holds a third of all rows costs one partial row for each
task. Group estimates are broadcast below a checked number of groups; beyond it they are joined
with the large groups spread over salted copies.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.llm.statistics import count_chars, repeated_lines, repeated_words, words_of
from gridops.session import new_run_dir, workspace

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
SHARE = 0.6  # of a group's rows that its estimate rests on
STARTS = (0.25, 0.5, 0.75)  # quantiles of all statistics that the search starts from
STEPS = 2
CONSISTENCY = 2.06  # makes the covariance of the nearest three fifths that of a whole normal sample in 3 dimensions
MARGINS = (0.04, 0.08, 0.12)  # differences of this size never count as outlying by themselves
WIDER_ROWS = 50
CUTOFF = 21.11  # one in 10,000 of the chi-square distribution with 3 degrees of freedom lies above
LEVELS = ["every", "language", "grp"]  # from wide to narrow
MOST_BROADCAST_GROUPS = 100_000  # about 15 MB
SALTS = 32
PAIRS = list(combinations_with_replacement(range(3), 2))


def text_measures(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``row`` (a struct of all columns of ``docs``), ``grp`` and the text's counts and base verdict."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    t = F.col("row").getField(text)
    rows = rows.select("row", words_of(t).alias("words"))
    rows = rows.select("row", "words", F.size("words").alias("size"))
    rows = rows.select(
        "row",
        F.struct(F.col("row").getField(lang).alias("lang"), F.col("row").getField(source).alias("source")).alias("grp"),
        F.col("size").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_chars(t, "[^#*$%&|<>]").alias("n_symbols"),
        repeated_lines(t).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed)


def _vector() -> list[Column]:
    """Shares under a square root and a length under a logarithm, which evens out their spread."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [F.sqrt(F.col("n_symbols") / chars), F.log(chars / words), F.sqrt(F.col("n_repeat_words") / words)]


def _estimates(moments: DataFrame, levels: list[str], wider: DataFrame | None) -> DataFrame:
    """Centre ``m0..m2``, covariance with margins ``v00..v22``, its determinant ``det`` and inverse ``p00..p22``.

    One row for each group of the last level and each ``start``; ``moments`` has their own rows ``n``, centre
    ``x0..x2`` and covariance ``c00..c22``.
    """
    names = [f"m{i}" for i in range(3)] + [f"v{i}{j}" for i, j in PAIRS]
    own = [F.col(f"x{i}") for i in range(3)] + [CONSISTENCY * F.col(f"c{i}{j}") + (MARGINS[i] ** 2 if i == j else 0) for i, j in PAIRS]
    if wider is not None:
        moments = _with_estimates(moments, wider.select(levels[-2], *names), [levels[-2]])
        own = [(F.col("n") * x + WIDER_ROWS * F.col(name)) / (F.col("n") + WIDER_ROWS) for x, name in zip(own, names)]
    c = lambda i, j: F.col(f"v{min(i, j)}{max(i, j)}")
    minor = lambda i, j: c((i + 1) % 3, (j + 1) % 3) * c((i + 2) % 3, (j + 2) % 3) - c((i + 1) % 3, (j + 2) % 3) * c((i + 2) % 3, (j + 1) % 3)
    found = moments.select(levels[-1], "start", "n", *(x.alias(name) for x, name in zip(own, names)))
    found = found.withColumn("det", sum(c(0, j) * minor(0, j) for j in range(3)))
    return found.select(levels[-1], "start", "n", "det", *names, *((minor(i, j) / F.col("det")).alias(f"p{i}{j}") for i, j in PAIRS))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x0..x2`` from the group's centre."""
    d = [F.col(f"x{i}") - F.col(f"m{i}") for i in range(3)]
    return sum((1 if i == j else 2) * d[i] * d[j] * F.col(f"p{i}{j}") for i, j in PAIRS)


def _with_estimates(rows: DataFrame, estimates: DataFrame, keys: list[str]) -> DataFrame:
    """Join each row to the estimates of its group; a group without one gets nulls."""
    if estimates.count() <= MOST_BROADCAST_GROUPS:
        return rows.join(F.broadcast(estimates), keys, "left")
    copies = estimates.withColumn("_salt", F.explode(F.array(*map(F.lit, range(SALTS)))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("x0", "x1", "x2"), F.lit(SALTS)).cast("int"))
    return salted.join(copies, [*keys, "_salt"], "left").drop("_salt")


def _fit_level(rows: DataFrame, levels: list[str], wider: DataFrame | None) -> DataFrame:
    """Estimates of the groups of the last of ``levels``, drawn towards those of the level before."""
    level = levels[-1]
    quantiles = [F.percentile_approx(f"x{i}", list(STARTS)).alias(f"q{i}") for i in range(3)]
    points = rows.groupBy(levels).agg(F.count("*").alias("n"), *quantiles).withColumn("start", F.explode(F.array(*map(F.lit, range(len(STARTS))))))
    points = points.select(*levels, "start", "n", *(F.get(f"q{i}", "start").alias(f"x{i}") for i in range(3)), *(F.lit(0.0).alias(f"c{i}{j}") for i, j in PAIRS))
    moments = [F.avg(f"x{i}").alias(f"x{i}") for i in range(3)] + [F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in PAIRS]
    estimates = _estimates(points, levels, wider).checkpoint()
    for _ in range(STEPS + 1):
        near = _with_estimates(rows, estimates, [level]).select(*rows.columns, "start", _distance().alias("d"))
        limits = near.groupBy(level, "start").agg(F.percentile_approx("d", SHARE).alias("limit")).checkpoint()
        inside = _with_estimates(near, limits, [level, "start"]).where("d <= limit")
        estimates = _estimates(inside.groupBy(*levels, "start").agg(F.count("*").alias("n"), *moments), levels, wider).checkpoint()
    others = [c for c in estimates.columns if c not in (level, "det", "start")]
    tightest = estimates.groupBy(level).agg(F.min(F.struct("det", "start", *others)).alias("best"))
    return tightest.select(level, *(f"best.{c}" for c in others)).checkpoint()


def fit_groups(measures: DataFrame) -> DataFrame:
    """Centre ``m0..m2``, covariance ``v00..v22``, its inverse ``p00..p22`` and number of rows ``n`` of each ``grp``."""
    workspace(measures.sparkSession)
    keys = [F.lit(0).alias("every"), F.struct("grp.lang").alias("language"), "grp"]
    rows = measures.where(~F.col("base_failed")).select(*keys, *(x.alias(f"x{i}") for i, x in enumerate(_vector()))).checkpoint()
    estimates = None
    for n in range(len(LEVELS)):
        estimates = _fit_level(rows, LEVELS[: n + 1], estimates)
    return estimates


def judge(measures: DataFrame, estimates: DataFrame) -> DataFrame:
    """``measures`` with ``distance`` (squared) and ``kept``; base failures are never kept.

    ``measures`` should be stored, or every text is counted again.
    """
    rows = measures.select("*", *(x.alias(f"x{i}") for i, x in enumerate(_vector())))
    judged = _with_estimates(rows, estimates, ["grp"]).withColumn("distance", _distance())
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)
    return judged.select(*measures.columns, "distance", kept.alias("kept"))


def apply_rules(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` that pass all rules. Null texts count as empty and fail; repeated rows stay."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "quality_rules")
    text_measures(docs).write.parquet(folder)  # with the texts, so that each is counted once
    measures = spark.read.parquet(folder)
    return judge(measures, fit_groups(measures)).where("kept").select("row.*")
