"""Which tokens of two tokenizers cover the same bytes of a text, and which pairs go together corpus-wide.

Both tokenizers cut the same bytes, so each token's start lies in exactly one token of the other side.
``pandas.merge_asof``, keyed by document, finds it in both directions; the union of the two holds every
overlap once. Places where tokens of both sides end cut a text into groups, the smallest stretches
that both sides cover with whole tokens.

Documents are written once with their linked pairs and how often each occurs. The corpus-wide count of
a pair is a sum over that table, and joining the counts back gives each document's share of the pairs
that are the most frequent ones for their second token. The table of pairs is broadcast only while it
is small; beyond that the join is spread so that no frequent pair lands in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridops.llm.batches import slices, texts_of
from gridops.llm.byte_bpe import Vocabulary, encoder_for
from gridops.session import bounded_broadcast, join_parameters, new_run_dir

SPACE_MARK = "▁"
PAIR_ROWS = 3_000_000  # pairs broadcast at most, about 100 MB
_TEXT_BYTES = 2 << 20


class PieceVocabulary:
    """A sentencepiece model: the ids of texts and the bytes that each id stands for."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        # <0xHH> stands for one byte, and the mark for a space.
        read = lambda i, p: bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
        self.table = TokenBytes([read(i, p) for i, p in enumerate(pieces)])
        # If the mark only begins pieces, no piece reaches over a single space, and words can be encoded apart.
        self._apart = not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)

    def _whole(self, text: str) -> bool:
        return not self._apart or "  " in text or text[:1] == " " or text[-1:] == " " or SPACE_MARK in text

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, to which the model adds a leading space; distinct words are encoded once."""
        found = [np.array(self._model.encode(t, num_threads=1), np.int64) if self._whole(t) else None for t in texts]
        plain = [i for i, ids in enumerate(found) if ids is None]
        if not plain:
            return found
        split = pc.split_pattern(pa.array([texts[i] for i in plain], pa.string()), " ")
        words = split.flatten().dictionary_encode()
        ids = self._model.encode(words.dictionary.to_pylist(), num_threads=1)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        starts, at = np.cumsum(sizes) - sizes, words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        joined = np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum())[np.repeat(starts[at] - ends[:-1], sizes[at]) + np.arange(ends[-1])]
        cuts = ends[np.cumsum([0, *pc.list_value_length(split).to_pylist()])]
        for i, start, end in zip(plain, cuts, cuts[1:]):
            found[i] = joined[start:end]
        return found


class TokenBytes:
    """The bytes of every id of a vocabulary, laid end to end."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._data = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        before = np.cumsum(lengths) - lengths
        return self._data[np.repeat(self._starts[ids] - before, lengths) + np.arange(lengths.sum())].tobytes()


def _written_ids(size: int, marks: str) -> pa.Array:
    """Every id as decimal digits with each of two marks behind it, in one array."""
    return pa.array([f"{i}{mark}" for i in range(size) for mark in marks], pa.large_string())


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (A) with those of a sentencepiece model (B)."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self._a, self._b = encoder_for(tokenizer_json), PieceVocabulary(model)
        bytes_of_a = Vocabulary(tokenizer_json)
        self._table_a = TokenBytes([bytes_of_a.decode(np.array([i])) for i in range(len(bytes_of_a.lengths))])
        self._table_b = self._b.table
        self._text_a = _written_ids(len(self._table_a.lengths), ",|")
        self._text_b = _written_ids(len(self._table_b.lengths), ",;")

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides; none for a text that is empty or that either side does not give back byte by byte."""
        none = np.empty(0, np.int64)
        spaced = [" " + t for t in texts]
        ids_a, ids_b = [np.frombuffer(ids, "<u4").astype(np.int64) for ids in self._a.encode(spaced)], self._b.encode(texts)
        whole = [
            bool(t) and self._table_a.join(a) == s.encode() == self._table_b.join(b) for t, s, a, b in zip(texts, spaced, ids_a, ids_b)
        ]
        return [a if w else none for a, w in zip(ids_a, whole)], [b if w else none for b, w in zip(ids_b, whole)]

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray | pa.Array]:
        """The columns of ``ALIGNED`` for some texts."""
        lists_a, lists_b = self.encode(texts)
        sizes_a, sizes_b = (np.array([len(x) for x in lists], np.int64) for lists in (lists_a, lists_b))
        a, b = np.concatenate(lists_a), np.concatenate(lists_b)
        doc_a, doc_b = np.repeat(np.arange(len(texts)), sizes_a), np.repeat(np.arange(len(texts)), sizes_b)
        # Both sides hold the same bytes, so places counted over all texts agree.
        lengths_a, lengths_b = self._table_a.lengths[a], self._table_b.lengths[b]
        side_a = pd.DataFrame({"doc": doc_a, "start": np.cumsum(lengths_a) - lengths_a, "token": np.arange(len(a))})
        side_b = pd.DataFrame({"doc": doc_b, "start": np.cumsum(lengths_b) - lengths_b, "token": np.arange(len(b))})
        over_a = pd.merge_asof(side_a, side_b, on="start", by="doc")["token_y"].to_numpy(np.int64)
        over_b = pd.merge_asof(side_b, side_a, on="start", by="doc")["token_y"].to_numpy(np.int64)
        # Tokens that start together are found from both sides; every other overlap from one.
        opens_a = side_b["start"].to_numpy()[over_a] == side_a["start"].to_numpy()
        opens_b = side_a["start"].to_numpy()[over_b] == side_b["start"].to_numpy()
        from_b = np.flatnonzero(~opens_b)
        link_a, link_b = np.concatenate([np.arange(len(a)), over_b[from_b]]), np.concatenate([over_a, from_b])
        count = lambda docs: np.bincount(docs, minlength=len(texts)).astype(np.int64)
        return {
            "n_a": sizes_a,
            "n_b": sizes_b,
            "n_groups": count(doc_a[opens_a]),
            "n_links": count(doc_a[link_a]),
            "groups_sha256": self._digests(a, b, np.cumsum(opens_a) - 1, np.cumsum(opens_b) - 1, sizes_a + sizes_b),
            **self._pairs(doc_a[link_a], a[link_a], b[link_b], len(texts)),
        }

    def _digests(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Hashes of ``a1,a2|b1;a3|b2,b3``: the groups of each text; empty for a text without tokens."""
        last_a, last_b = (np.diff(group, append=-1) != 0 for group in (group_a, group_b))
        before_b = np.cumsum(np.bincount(group_a, minlength=1))  # tokens of A up to and in each group
        before_a = np.concatenate([[0], np.cumsum(np.bincount(group_b, minlength=1))])  # tokens of B before it
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_a[group_a]] = 2 * a + last_a
        order[np.arange(len(b)) + before_b[group_b]] = 2 * b + last_b + len(self._text_a)
        written = pa.concat_arrays([self._text_a, self._text_b]).take(pa.array(order))
        cuts = np.frombuffer(written.buffers()[1], np.int64)[np.cumsum([0, *sizes])]
        data = memoryview(written.buffers()[2]) if len(order) else b""
        return [hashlib.sha256(data[start : end - 1]).hexdigest() if end > start else "" for start, end in zip(cuts.tolist(), cuts[1:].tolist())]

    def _pairs(self, docs: np.ndarray, a: np.ndarray, b: np.ndarray, n: int) -> dict[str, pa.Array]:
        """Each text's distinct linked id pairs as ``a * (ids of B) + b``, and how many links hold each."""
        ids_a, ids_b = len(self._table_a.lengths), len(self._table_b.lengths)
        found, times = np.unique((docs * ids_a + a) * ids_b + b, return_counts=True)
        owner, pairs = np.divmod(found, ids_a * ids_b)
        ends = pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32())
        lists = lambda values: pa.ListArray.from_arrays(ends, pa.array(values))
        return {"pairs": lists(pairs), "times": lists(times.astype(np.int32))}


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """The worker's aligner, which serves the next task too."""
    return Aligner(tokenizer_json, model)


def align_documents(docs: DataFrame, tokenizer_json: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the columns of ``ALIGNED`` for every row of ``docs``; see ``Aligner``.

    Null and empty texts, and those that either vocabulary does not give back byte by byte, have no tokens.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_json, model)
        for batch in slices(batches, 1, _TEXT_BYTES):
            yield pa.RecordBatch.from_pydict({"key": batch.column(0)} | aligner.align(texts_of(batch, 1)))

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, {ALIGNED}")


def pair_counts(aligned: DataFrame, ids_b: int) -> DataFrame:
    """``pair``, its number of links over all documents, and whether that is the highest of its second id."""
    linked = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("p.pairs", "p.times")
    counts = linked.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("links")).withColumn("b", F.col("pair") % ids_b)
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def token_overlaps(
    docs: DataFrame, tokenizer_json: str, model: bytes, key: str = "doc_id", text: str = "text", max_broadcast_rows: int = PAIR_ROWS
) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, weighed by corpus-wide counts.

    Returns ``key``, the tokens of both sides ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` (overlapping pairs of
    tokens), ``n_best`` (links whose id pair is linked most often for its B id, ties included), ``count_sum`` (the
    counts of all links' pairs) and ``groups_sha256``. Each row of ``docs`` counts, repeated ones and null keys too;
    a document without tokens has zeros and an empty digest. Other columns are not read.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "token_alignment")
    ids_b = _piece_count(model)
    aligned = align_documents(docs, tokenizer_json, model, key, text).withColumn("row", F.monotonically_increasing_id())
    aligned.write.option("compression", "zstd").parquet(f"{folder}/documents")
    aligned = spark.read.parquet(f"{folder}/documents")
    pair_counts(aligned, ids_b).write.parquet(f"{folder}/pairs")
    counts, small = bounded_broadcast(spark.read.parquet(f"{folder}/pairs"), max_broadcast_rows)
    linked = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", F.col("p.pairs").alias("pair"), "p.times")
    sums = join_parameters(linked, counts, ["pair"], small).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("links")).alias("count_sum")
    )
    total = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return aligned.join(sums, "row", "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", total("n_best"), total("count_sum"), "groups_sha256"
    )


def _piece_count(model: bytes) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
