"""Secret scan with corpus-wide ownership frequency.

Patterns find credentials in every text, and tokens that only look like one. What tells a live
credential from an example in a copied manual is who holds it: the hash of every candidate is
counted over the distinct documents and owners (sources) of the whole corpus. A candidate held by
few owners is live-looking; one that many owners share is a widely copied example. Tokens without
a telling name count as secrets only if they are live-looking.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridops.llm.batches import slices, texts_of
from gridops.session import workspace

KINDS = ("assign", "access", "hex", "token")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_NAMES = ("passw", "secret", "token", "api")  # one is in every match of _ASSIGN
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_DIGIT_RUN = re.compile(r"[0-9][A-Za-z0-9+/_=-]{9,}|[A-Za-z0-9+/_=-]{10,}[0-9]")
# Every text with a candidate matches; cheap enough to run on all texts.
_SUSPECT = r"(?i:passw|secret|token|api)|AKIA[A-Z0-9]{12}|[A-Za-z0-9+/_=-]{20}"
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}(?![A-Za-z0-9+/_=-])")


def _random_looking(token: str) -> bool:
    """Upper case, lower case and digits, at 3.5 bits a character or more."""
    if not (any(map(str.isdigit, token)) and any(map(str.isupper, token)) and any(map(str.islower, token))):
        return False
    return -sum(n / len(token) * math.log2(n / len(token)) for n in Counter(token).values()) >= 3.5


def find_candidates(text: str) -> list[tuple[int, int, int, int]]:
    """Start, place in ``KINDS``, end (exclusive) and value hash of every candidate, sorted; code points."""
    found, lower = [], text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    if _DIGIT_RUN.search(text):
        base = list(found)
        found += [(m.start(), 3, m.end(), m[0]) for m in _TOKEN.finditer(text) if _random_looking(m[0]) and all(m.end() <= s or e <= m.start() for s, _, e, _ in base)]
    return sorted((s, k, e, xxh64_intdigest(v.encode()) - (1 << 63)) for s, k, e, v in found)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source", most_owners: int = 2) -> DataFrame:
    """One row per row of ``docs``: its key and ``spans``, sorted by start.

    A span has ``start``, ``kind`` (place in ``KINDS``), ``end``, ``n_docs`` and ``n_owners`` that hold
    its value, and ``live`` (at most ``most_owners`` owners). A null or empty text has no span. A null
    owner counts as one owner, a null key as one document. Repeated rows stay.
    """
    workspace(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())]))
        for batch in slices(batches, 1):
            found = [[dict(zip(("start", "kind", "end", "value"), c)) for c in find_candidates(t)] for t in texts_of(batch, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, kind)], ["key", "owner", "found"])

    types = {c: docs.schema[c].dataType.simpleString() for c in (key, owner)}
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(owner).alias("owner"))
    rows = texts.mapInArrow(run, f"key {types[key]}, owner {types[owner]}, found array<struct<start:long, kind:int, end:long, value:long>>")
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    each = rows.where(F.size("found") > 0).select("row", "key", "owner", F.explode("found").alias("c")).select("row", "key", "owner", "c.*")
    by_document = each.groupBy("value", "owner", "key").agg(F.lit(1).alias("one"))
    by_owner = by_document.groupBy("value", "owner").agg(F.count("*").alias("n_docs"))
    counts = by_owner.groupBy("value").agg(F.sum("n_docs").alias("n_docs"), F.count("*").alias("n_owners"))
    judged = each.join(counts, "value").withColumn("live", F.col("n_owners") <= most_owners)
    judged = judged.where((F.col("kind") < 3) | F.col("live"))
    spans = judged.groupBy("row", "key").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "n_docs", "n_owners", "live"))).alias("spans"))
    # Only documents with candidates take part in the join.
    with_any = rows.where(F.size("found") > 0).select("row", "key").join(spans.select("row", "spans"), "row", "left").select("key", "spans")
    none = rows.where(F.size("found") == 0).select("key", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return with_any.union(none).select(F.col("key").alias(key), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    name = lambda k: F.element_at(F.array(*map(F.lit, KINDS)), k + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")


def mask_spans(text: str, starts: Iterable[int], ends: Iterable[int], mark: str) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by ``mark``; starts are sorted."""
    pieces, at = [], 0
    for start, end in zip(starts, ends):
        if start >= at:
            pieces += [text[at:start], mark]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all columns and rows stay.

    Rows are matched to their spans by key and text hash, so repeated keys do no harm. Only texts that
    could hold a secret are shuffled. Null and empty texts stay as they are.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else mask_spans(t, a, b, mark) for t, a, b in zip(texts, starts, ends)], dtype=object)

    same = (F.col(key), F.xxhash64(text))
    found = scan(docs.select(F.struct(*same).alias("id"), text, owner), "id", text, owner).where(F.size("spans") > 0)
    found = found.select(F.col("id").getField(key).alias("_key"), F.col("id").getField("col2").alias("_hash"), F.col("spans").alias("_spans")).dropDuplicates(["_key", "_hash"]).checkpoint()
    suspect = F.coalesce(F.col(text).rlike(_SUSPECT), F.lit(False))
    clean, docs = docs.where(~suspect), docs.where(suspect)
    joined = docs.join(found, docs[key].eqNullSafe(found["_key"]) & (F.xxhash64(docs[text]) == found["_hash"]), "left")
    held = F.when(F.col("_spans").isNotNull(), F.col(text))  # other texts need no trip to Python
    return joined.withColumn(text, F.coalesce(masked(held, "_spans.start", "_spans.end"), text)).select(*clean.columns).union(clean)
