"""Toxicity by class-conditional Kneser-Ney language models over the characters of words.

Toxic and ordinary labelled texts each give counts of a character after the three before it in its word.
Where a class has not seen an expression, it backs off to continuation counts that both classes share, so
a rare expression weighs nothing by itself. A word's evidence is its toxic log-likelihood minus its ordinary
one, divided by its length; in a long word, or a script without spaces, its most toxic stretch counts. A text
is judged by its most toxic words and by its mean, through a logistic curve.

Characters are taken as they are, in lower case, and counted over all labelled training texts, so the table
of log-likelihood ratios grows with the corpus and its scripts. Spark computes it by aggregation. While it is
small it goes to the workers as a sorted array; beyond that, the distinct words of all texts are joined with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.llm.batches import slices
from gridops.llm.labels import bounded_sample, one_label, remainder
from gridops.session import join_parameters, new_run_dir

DISCOUNT = 0.75
HISTORY = 3  # three code points of 21 bits each fill a 64-bit number
STRETCH, SHORTEST = 7, 5  # characters of a word that count together, its end included; shorter words count as five
TABLE_ROWS = 4_000_000  # ratios sent to the workers at most, about 50 MB
ANY = -1  # stands for every character that was not seen after a history


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text in lower case; null has none."""
    split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    words = split.flatten()
    filled = pc.greater(pc.binary_length(words), 0)  # an empty text splits into one empty word
    kept = np.cumsum([0, *filled.to_numpy(zero_copy_only=False)])
    ends = kept[np.cumsum([0, *pc.list_value_length(split).to_numpy(zero_copy_only=False)])]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(filled))


class Grams:
    """Every character of some words, and the end of each, with the three characters before it in the word."""

    def __init__(self, words: list[str]):
        gap = " " * HISTORY
        codes = np.frombuffer((gap + gap.join(words) + gap).encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        is_space = codes == 32
        at = np.flatnonzero(~is_space | np.concatenate([[False], ~is_space[:-1]]))
        self.last = codes[at]
        self.before = sum(codes[at - i] << (21 * (i - 1)) for i in range(1, HISTORY + 1))
        ends = np.flatnonzero(self.last == 32)
        self.starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else np.empty(0, np.int64)
        self.sizes = ends + 1 - self.starts


def mixed(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One 64-bit number for a history and a character; two pairs meet with negligible chance."""
    key = before.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + last.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (key ^ (key >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


COUNTS = ["toxic", "ordinary", "first_toxic", "first_ordinary"]


def count_grams(texts: DataFrame) -> DataFrame:
    """``before``, ``last`` and ``COUNTS``: how often each class of ``texts`` (``text``, ``toxic``, ``first``) has each gram."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            split = split_words(batch.column(0))
            words = split.flatten().dictionary_encode()
            if not len(words.dictionary):
                continue
            owner = pc.list_parent_indices(split).to_numpy()
            marks = np.stack([np.array(batch.column(i).to_pylist(), bool) for i in (1, 2)])
            grams = Grams(words.dictionary.to_pylist())
            _, index, group = np.unique(mixed(grams.before, grams.last), return_index=True, return_inverse=True)
            columns = {"before": grams.before[index], "last": grams.last[index].astype(np.int32)}
            for name, chosen in zip(COUNTS, (marks[0], ~marks[0], marks[0] & marks[1], ~marks[0] & marks[1])):
                times = np.bincount(words.indices.to_numpy()[chosen[owner]], minlength=len(words.dictionary))
                columns[name] = np.bincount(group, np.repeat(times, grams.sizes), len(index)).astype(np.int64)
            yield pa.RecordBatch.from_pydict(columns)

    rows = texts.select("text", "toxic", "first").mapInArrow(run, "before long, last int, " + ", ".join(f"{c} long" for c in COUNTS))
    return rows.groupBy("before", "last").agg(*(F.sum(c).alias(c) for c in COUNTS))


def ratios(counts: DataFrame, toxic: str, ordinary: str) -> DataFrame:
    """``before``, ``last``, ``ratio``: log P(character | history, toxic) - log P(character | history, ordinary).

    A row whose ``last`` is ``ANY`` gives the ratio of all characters not seen after a history.
    """
    seen = counts.where(F.col(toxic) + F.col(ordinary) > 0).select("before", "last", F.col(toxic).alias("t"), F.col(ordinary).alias("o"))
    shorter = F.col("before").bitwiseAND((1 << 21 * (HISTORY - 1)) - 1).alias("shorter")
    continued = seen.groupBy(shorter, "last").agg(F.count(F.lit(1)).alias("n"))
    shared = continued.join(continued.groupBy("shorter").agg(F.sum("n").alias("all")), "shorter").select("shorter", "last", (F.col("n") / F.col("all")).alias("shared"))
    totals = seen.groupBy("before").agg(*(f(c).alias(f"{n}_{c}") for c in "to" for n, f in (("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))))
    left = lambda c: F.when(F.col(f"all_{c}") > 0, DISCOUNT * F.col(f"kinds_{c}") / F.col(f"all_{c}")).otherwise(1.0)
    known = lambda c: F.log(F.greatest(F.col(c) - DISCOUNT, F.lit(0)) / F.greatest(f"all_{c}", F.lit(1)) + left(c) * F.col("shared"))
    exact = seen.withColumn("shorter", shorter).join(shared, ["shorter", "last"]).join(totals, "before").select("before", "last", (known("t") - known("o")).alias("ratio"))
    return exact.unionAll(totals.select("before", F.lit(ANY).alias("last"), (F.log(left("t")) - F.log(left("o"))).alias("ratio")))


class RatioTable:
    """A small table of ratios as sorted arrays."""

    def __init__(self, rows: pd.DataFrame):
        keys = mixed(rows["before"].to_numpy(np.int64), rows["last"].to_numpy(np.int64))
        order = np.argsort(keys)
        self.keys, self.ratios = np.append(keys[order], np.uint64(2**64 - 1)), np.append(rows["ratio"].to_numpy(np.float32)[order], np.float32(0))

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys[:-1], keys)
        return self.ratios[at], self.keys[at] == keys

    def of(self, grams: Grams) -> np.ndarray:
        found, known = self._find(mixed(grams.before, grams.last))
        other, seen = self._find(mixed(grams.before[~known], np.full((~known).sum(), ANY)))
        found[~known] = np.where(seen, other, 0)
        return found


def word_evidence(ratio: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the mean ratio of its most toxic stretch, and the sum over all its characters."""
    if not len(starts):
        return np.empty(0), np.empty(0)
    sums = np.concatenate([[0.0], np.cumsum(ratio, dtype=float)])
    start, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    end = np.arange(1, len(ratio) + 1)
    window = np.minimum(size, STRETCH)
    whole = end - start >= window  # stretches cut off by the start of the word don't count
    means = np.where(whole, (sums[end] - sums[end - np.where(whole, window, 0)]) / np.maximum(window, SHORTEST), -np.inf)
    return np.maximum.reduceat(means, starts), sums[starts + sizes] - sums[starts]


EVIDENCE = 4  # the most toxic word, the mean of the three most toxic, the whole text's mean, and the log of its words


def text_evidence(texts: pa.Array, table: RatioTable) -> np.ndarray:
    """One row of evidence for each text; zeros without words."""
    split = split_words(texts)
    words = split.flatten().dictionary_encode()
    grams = Grams(words.dictionary.to_pylist())
    best, total = word_evidence(table.of(grams), grams.starts, grams.sizes)
    at, ends = words.indices.to_numpy(), np.cumsum([0, *pc.list_value_length(split).to_pylist()])
    found = np.zeros((len(texts), EVIDENCE))
    for i, (start, end) in enumerate(zip(ends, ends[1:])):
        if end > start:
            own = at[start:end]
            top = np.sort(np.partition(best[own], -3)[-3:] if len(own) > 3 else best[own])
            found[i] = top[-1], top.sum() / 3, total[own].sum() / grams.sizes[own].sum(), np.log(len(own))
    return found


def joined_evidence(docs: DataFrame, table: DataFrame, text: str, into: str) -> DataFrame:
    """``docs`` with the evidence of ``text`` as an array, by joining the distinct words of all texts with the table."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "toxic_words")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    docs = spark.read.parquet(f"{folder}/texts")

    def words_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            split = split_words(batch.column(1))
            rows = pa.table({"_row": batch.column(0).take(pc.list_parent_indices(split)), "word": split.flatten()})
            yield from rows.group_by(["_row", "word"]).aggregate([([], "count_all")]).rename_columns(["_row", "word", "times"]).to_batches()

    def grams_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, 1 << 20):
            grams = Grams(batch.column(0).to_pylist())
            words = batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), grams.sizes)))
            yield pa.RecordBatch.from_pydict({"word": words, "place": np.arange(len(words)), "before": grams.before, "last": grams.last.astype(np.int32)})

    def measure(ratios: pd.Series) -> pd.DataFrame:
        sizes = ratios.map(len).to_numpy(np.int64)
        return pd.DataFrame(dict(zip(("best", "total"), word_evidence(np.concatenate(ratios.to_list()), np.cumsum(sizes) - sizes, sizes))))

    words = docs.select("_row", text).mapInArrow(words_of, "_row long, word string, times long")
    grams = words.select("word").distinct().mapInArrow(grams_of, "word string, place long, before long, last int")
    exact, other = table.where(F.col("last") != ANY), table.where(F.col("last") == ANY).select("before", F.col("ratio").alias("other"))
    known = join_parameters(join_parameters(grams, exact, ["before", "last"], False, "left"), other, ["before"], False, "left")
    ratio = F.coalesce("ratio", "other", F.lit(0.0))
    listed = known.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("place", ratio.alias("ratio"))))["ratio"].alias("ratios"))
    scored = listed.select("word", F.size("ratios").alias("size"), F.pandas_udf(measure, "best double, total double")("ratios").alias("e")).select("word", "size", "e.*")
    parts = join_parameters(words, scored, ["word"], False)
    tops = F.slice(F.sort_array(F.flatten(F.collect_list(F.array_repeat("best", F.least("times", F.lit(3)).cast("int")))), asc=False), 1, 3)
    sums = parts.groupBy("_row").agg(
        tops.alias("top"), (F.sum(F.col("total") * F.col("times")) / F.sum(F.col("size") * F.col("times"))).alias("mean"), F.log(F.sum("times")).alias("words")
    )
    evidence = F.array(F.col("top")[0], F.aggregate("top", F.lit(0.0), lambda a, b: a + b) / 3, "mean", "words")
    none = F.array(*[F.lit(0.0)] * EVIDENCE)
    return docs.join(sums.select("_row", evidence.alias(into)), "_row", "left").withColumn(into, F.coalesce(into, none)).drop("_row")


def with_evidence(docs: DataFrame, table: DataFrame, text: str, into: str, most: int) -> DataFrame:
    """``docs`` with the evidence of ``text``; a table of up to ``most`` rows goes to the workers as a whole."""
    if table.count() > most:
        return joined_evidence(docs, table, text, into)
    small = RatioTable(table.toPandas())

    def run(texts: pd.Series) -> pd.Series:
        rows = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        return pd.Series([row for part in slices([rows], 0) for row in text_evidence(part.column(0), small)])

    return docs.withColumn(into, F.pandas_udf(run, "array<double>")(text))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression (the last is the intercept) by Newton's method."""
    x = np.c_[features, np.ones(len(features))]
    weights, keep = np.zeros(x.shape[1]), np.r_[np.full(x.shape[1] - 1, ridge), 1e-6]
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(keep), x.T @ (p - labels) + keep * weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


class ToxicityModel:
    """A fitted table of ratios and a curve."""

    def __init__(self, table: DataFrame, weights: np.ndarray, most: int):
        self.table, self.weights, self.most = table, weights, most

    def score(self, docs: DataFrame, text: str = "text", into: str = "score") -> DataFrame:
        """``docs`` with a score from 0 to 1, higher for toxic; null and empty texts get the curve's value for no evidence."""
        found = with_evidence(docs, self.table, text, "_evidence", self.most)
        *weights, start = map(float, self.weights)
        curve: Column = sum((F.col("_evidence")[i] * w for i, w in enumerate(weights)), F.lit(start))
        return found.withColumn(into, 1 / (1 + F.exp(-F.greatest(F.least(curve, F.lit(30.0)), F.lit(-30.0))))).drop("_evidence")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int | None = 2, most_fitted: int = 20_000, table_rows: int = TABLE_ROWS
) -> ToxicityModel:
    """Learn from ``labels.toxic`` of documents whose key does not fall into fold ``held_out`` (null: of all).

    The curve is fitted on about ``most_fitted`` texts of the last other fold at most, with counts from the rest;
    the final counts then cover all training texts, those of that fold too. Without labels of both classes every text
    gets the same score: the share of toxic labels, or 0 if there is none.
    """
    curve = [f for f in range(folds) if f != held_out][-1]
    fold = remainder("doc_id", folds)
    trains = F.lit(True) if held_out is None else fold != held_out
    known = one_label(labels, "toxic").where(trains)
    texts = docs.select("doc_id", "text").where(trains)
    labelled = texts.join(known.hint("merge"), "doc_id")  # labels grow with the corpus: never broadcast
    folder = new_run_dir(docs.sparkSession, "toxicity")
    store = lambda df, name: df.write.parquet(f"{folder}/{name}") or df.sparkSession.read.parquet(f"{folder}/{name}")
    counts = store(count_grams(labelled.withColumn("first", fold != curve)), "counts")
    sample = texts.join(bounded_sample(known.where(fold == curve), most_fitted), "doc_id").select("text", "toxic")
    first = store(ratios(counts, "first_toxic", "first_ordinary"), "first_ratios")
    fitted = with_evidence(sample, first, "text", "evidence", table_rows).select("evidence", "toxic").toPandas()
    y = fitted["toxic"].to_numpy(float)
    table = store(ratios(counts, "toxic", "ordinary"), "ratios")
    if len(set(y)) == 2:
        return ToxicityModel(table, fit_logistic(np.array(fitted["evidence"].to_list()), y), table_rows)
    share = min(max(y.mean() if len(y) else 0.0, 1e-9), 1 - 1e-9)
    return ToxicityModel(table, np.array([0.0] * EVIDENCE + [np.log(share / (1 - share))]), table_rows)
