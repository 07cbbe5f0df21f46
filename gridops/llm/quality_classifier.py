"""Document quality by a sparse ensemble of rules over text statistics.

A small forest is grown on labelled documents; every path from a root becomes a rule, a conjunction
of comparisons of statistics. A logistic regression with an L1 penalty gives most rules no weight. The
remaining ones compile into one Spark column expression, so scoring is a plain scan without a model
on the executors, and the rules can be read.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.llm.labels import bounded_sample, one_label, remainder
from gridops.llm.statistics import count_chars, repeated_words, words_of
from gridops.session import workspace

Rule = tuple[tuple[str, str, float], ...]  # statistic, "<=" or ">", threshold
STATISTICS = ("log_words", "word_length", "signs", "exclamations", "capitals", "digits", "distinct_words", "repeated_words")
_BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row's other columns and ``STATISTICS``; all are 0 for null and empty texts."""
    others = [c for c in docs.columns if c != text]
    t, rows = F.col("_text"), docs.select(*others, F.col(text).alias("_text"), words_of(F.col(text)).alias("_words"))
    rows = rows.select("*", F.size("_words").alias("_size"), F.length(F.array_join("_words", "")).alias("_chars"))
    words, chars = F.greatest("_size", F.lit(1)), F.greatest("_chars", F.lit(1))
    values = [
        F.log1p("_size"),
        F.col("_chars") / words,
        count_chars(t, "[^#*$%&|<>]") / chars,
        count_chars(t, "[^!?]") / chars,
        count_chars(t, r"[^\p{Lu}]") / chars,
        count_chars(t, "[^0-9]") / chars,
        F.size(F.array_distinct("_words")) / words,
        repeated_words(F.col("_words")) / words,
    ]
    return rows.select(*others, *(v.cast("double").alias(name) for name, v in zip(STATISTICS, values)))


def paths(forest: str) -> list[Rule]:
    """Every path from a root to a node, from a forest's printed form."""
    found, stack = {}, []
    for m in filter(None, map(_BRANCH.match, forest.splitlines())):
        while stack and stack[-1][0] >= len(m[1]):
            stack.pop()
        stack.append((len(m[1]), (STATISTICS[int(m[2])], m[3], float(m[4]))))
        found[tuple(sorted({condition for _, condition in stack}))] = None
    return list(found)


def holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (F.col(name) <= at if sign == "<=" else F.col(name) > at for name, sign, at in rule))


class RuleEnsemble:
    """Weighted rules and an intercept."""

    def __init__(self, rules: list[tuple[Rule, float]], intercept: float):
        self.rules, self.intercept = rules, intercept

    def score(self) -> Column:
        """0 to 1 over the columns ``STATISTICS``, higher for good documents."""
        total = sum((F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, most_fitted: int = 10_000, penalty: float = 0.002) -> RuleEnsemble:
    """Learn ``labels.quality`` from about ``most_fitted`` labelled documents at most, none of fold ``held_out``.

    Without labels of both classes there are no rules, and every score is the share of good labels (0.5 without any).
    """
    workspace(docs.sparkSession)
    known = one_label(labels, "quality").where(remainder("doc_id", folds) != held_out)
    rows = with_statistics(docs.select("doc_id", "text").join(bounded_sample(known, most_fitted), "doc_id")).withColumn("label", F.col("quality").cast("double"))
    rows = rows.select("label", *STATISTICS).coalesce(8).checkpoint()
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleEnsemble([], 0.0 if not n else 7.0 if good else -7.0)
    vectors = rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=12, maxDepth=3, subsamplingRate=0.7, featureSubsetStrategy="0.5", seed=7).fit(vectors)
    rules = paths(forest.toDebugString)
    if not rules:
        return RuleEnsemble([], 0.0)
    held = rows.select("label", array_to_vector(F.array(*(holds(r).cast("double") for r in rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(held)
    return RuleEnsemble([(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w], float(lasso.intercept))
