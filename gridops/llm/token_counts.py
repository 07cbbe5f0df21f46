"""How many BPE tokens a text has, counted by merging alone.

Each word starts as a linked list of single bytes. A heap holds every adjacent pair that the
vocabulary can merge; the pair of lowest rank is merged first, and the two pairs that this makes are
pushed in turn. What is left in the list are the word's tokens, so their number is the initial
symbols minus the merges, and no token id is ever looked up.

Such vocabularies drop white space, so a text is the sum of its parts between white space. Each
distinct part of a few megabytes of text is counted once; parts seen lately are remembered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridops.llm.batches import slices

# Parts of these characters (printable ASCII, Latin letters up to U+017F but for the dotted capital I) are lower-cased and
# cut into words together; they are in composed form and hold no white space.
_PLAIN = re.compile("[!-~À-įı-ſ]*")
_REMEMBERED = 700_000  # parts and words kept in a worker, at about 150 bytes each


class MergeCounter:
    """Counts tokens as the ``tokenizers`` library gives them for a BPE file that ends words with a suffix.

    Special tokens written out in a text count as one token each, which is the library's default.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        library = Tokenizer.from_str(tokenizer_json)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        self._word_end = spec["model"]["end_of_word_suffix"] or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self._merges = {(a, b): (rank, a + b) for rank, (a, b) in enumerate(pairs)}
        special = [re.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self._special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self._words: dict[str, int] = {}
        self._parts: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of one word, given as one character for each byte."""
        merges = self._merges
        symbols: list[str | None] = [*word[:-1], word[-1] + self._word_end]
        last = left = len(symbols)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        heap = [(*merges[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heapify(heap)
        while heap:
            _, merged, i = heappop(heap)
            j = after[i]
            # A pair is stale if one of its symbols has been merged since.
            if symbols[i] is None or j == last or merges.get((symbols[i], symbols[j]), (0, None))[1] != merged:
                continue
            symbols[i], symbols[j] = merged, None
            left -= 1
            k = after[i] = after[j]
            if k < last:
                before[k] = i
                if found := merges.get((merged, symbols[k])):
                    heappush(heap, (*found, i))
            h = before[i]
            if h >= 0 and (found := merges.get((symbols[h], merged))):
                heappush(heap, (*found, h))
        return left

    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self._splitter.pre_tokenize_str(text)

    def _word_count(self, word: str) -> int:
        count = self._words.get(word)
        if count is None:
            count = self._words[word] = self.word(word)
        return count

    def _other_part(self, part: str) -> int:
        """Tokens of a part with special tokens, rare characters or rare white space."""
        pieces = self._special.split(part)
        words = (w for p in pieces if p for w, _ in self._split(self._normalizer.normalize_str(p)))
        return len(pieces) - 1 + sum(map(self._word_count, words))

    def parts(self, parts: list[str]) -> np.ndarray:
        """Tokens of each part; a part holds no ASCII white space."""
        known = self._parts
        for seen in (known, self._words):
            if len(seen) > _REMEMBERED:
                seen.clear()
        unseen = [p for p in parts if p not in known]
        plain = []
        for p in unseen:
            if _PLAIN.fullmatch(p) and "<|" not in p:
                plain.append(p)
            else:
                known[p] = self._other_part(p)
        # The words of plain parts are found in one call; a word belongs to the part in which it starts.
        ends = np.cumsum([len(p) + 1 for p in plain])
        words = self._split(" ".join(plain).lower()) if plain else []
        owner = np.searchsorted(ends, [start for _, (start, _) in words], side="right")
        counts = np.bincount(owner, [self._word_count(w) for w, _ in words], len(plain)) if words else np.zeros(len(plain))
        known.update(zip(plain, counts.astype(np.int64).tolist()))
        return np.fromiter(map(known.__getitem__, parts), np.int64, len(parts))

    def texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        parts = split.flatten().dictionary_encode()
        ends = np.concatenate([[0], np.cumsum(self.parts(parts.dictionary.to_pylist())[parts.indices.to_numpy()])])
        return np.diff(ends[np.cumsum([0, *pc.list_value_length(split).to_pylist()])])


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> MergeCounter:
    """The worker's counter, which serves the next task too."""
    return MergeCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    A null text counts as empty: no bytes, no tokens. Repeated rows and null keys stay, other columns
    are not read, an empty table gives no rows, and texts of any length are counted whole.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_json)
        for batch in slices(batches, 1):
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_pydict({"key": batch.column(0), "n_bytes": sizes, "n_tokens": counter.texts(batch.column(1))})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, n_bytes long, n_tokens long")
    return rows.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
