"""Byte-level BPE: text to token ids, character spans of tokens, and ids back to bytes.

The vocabulary is a public ``tokenizers`` JSON file, read once by the caller. Such a vocabulary
writes every byte as one printable character; ``byte_table`` reverses that mapping, so decoding
joins the tokens' bytes and a character split over several tokens comes back whole.

Encoding splits texts where no token of the split pattern can continue, and encodes each distinct
word of a few megabytes of text once. Every id comes from the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridops.llm.batches import slices, texts_of

# White space next to a space belongs to one run, which the split pattern looks at as a whole.
_OTHER_SPACES = "\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200C)))
_LETTER_THEN_SIGN = r"([A-Za-z])([!-/:-@\[-`{-~])"
_TOGETHER = 100  # words encoded as one text


def byte_table() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in order for U+0100 onwards.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """The bytes of every id, laid end to end for vectorised decoding."""

    def __init__(self, tokenizer_json: str):
        spec, table = json.loads(tokenizer_json), byte_table()
        tokens = {i: bytes(table[c] for c in token) for token, i in spec["model"]["vocab"].items() if all(c in table for c in token)}
        tokens |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array([len(t) for t in ordered], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(ordered), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        before = np.cumsum(lengths) - lengths
        return self.data[np.repeat(self.starts[ids] - before, lengths) + np.arange(lengths.sum())].tobytes()

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character and end (exclusive) of every token; tokens that share a split character both hold it."""
        data = np.frombuffer(text.encode(), np.uint8)
        char = np.cumsum((data & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.lengths[ids])
        return char[ends - self.lengths[ids]], char[ends - 1] + 1


def _needs_whole(text: str) -> bool:
    """True if the split pattern may look at a run of white space, or the text holds the mark for signs.

    Up to two line breaks before a word are tokens of their own. Any rare white space counts as a run.
    """
    return "  " in text or " \n" in text or "\n " in text or "\n\n\n" in text or text.endswith((" ", "\n\n")) or "\0" in text or any(c in text for c in _OTHER_SPACES)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True  # their strings are ordinary text here
        self._lengths = Vocabulary(tokenizer_json).lengths

    def _encode(self, texts: list[str]) -> np.ndarray:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.array(e.ids, "<u4") for e in found])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of distinct words, end to end, and where each word's ids start and how many there are."""
        marked = pc.starts_with(words, "\0")
        after_space = pc.invert(pc.or_(marked, pc.starts_with(words, "\n")))
        placed = pc.binary_join_element_wise(pc.if_else(after_space, " ", ""), pc.replace_substring(words, "\0", "\n"), "")
        groups = pa.array([*range(0, len(placed), _TOGETHER), len(placed)], pa.int32())
        ids = self._encode(pc.binary_join(pa.ListArray.from_arrays(groups, placed), "").to_pylist())
        ends = np.searchsorted(np.cumsum(self._lengths[ids]), np.cumsum(pc.binary_length(placed).to_numpy())) + 1
        starts = np.concatenate([[0], ends[:-1]]) + marked.to_numpy(zero_copy_only=False)
        return ids, starts, ends - starts

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; every distinct word of all texts is encoded once.

        Words are cut before single spaces, line breaks, and signs behind a letter. A word after a space
        is written without it, one after a line break with it, and signs behind a zero byte.
        """
        encoded = [self._encode([t]).tobytes() if _needs_whole(t) else None for t in texts]
        plain = [i for i, ids in enumerate(encoded) if ids is None]
        if not plain:
            return encoded
        # A line break before each text makes its first word like any other; its id is left out again.
        lines = pa.array([("\n" + texts[i]).replace("\n", " \n")[1:] for i in plain])
        split = pc.split_pattern(pc.replace_substring_regex(lines, _LETTER_THEN_SIGN, "\\1 \0\\2"), " ")
        words = split.values.dictionary_encode()
        ids, starts, sizes = self._encode_words(words.dictionary)
        at = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        ids = ids[np.repeat(starts[at] - ends[:-1], sizes[at]) + np.arange(ends[-1])]
        cuts = ends[split.offsets.to_numpy()].tolist()
        for i, start, end in zip(plain, cuts, cuts[1:]):
            encoded[i] = ids[start + 1 : end].tobytes()
        return encoded


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """The worker's encoder, which serves the next task too."""
    return Encoder(tokenizer_json)


def _id_lists(encoded: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode_documents(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text", spans: bool = False) -> DataFrame:
    """One row per row of ``docs``: its key, ``ids`` and, if asked for, ``token_start`` and ``token_end``.

    A null or empty text has no ids. Repeated rows and null keys stay; other columns are not read.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, vocabulary = encoder_for(tokenizer_json), Vocabulary(tokenizer_json) if spans else None
        for batch in slices(batches, 1):
            texts = texts_of(batch, 1)
            encoded = encoder.encode(texts)
            columns = {"key": batch.column(0), "ids": _id_lists(encoded)}
            if vocabulary:
                both = [vocabulary.spans(t, np.frombuffer(e, "<u4")) if e else ((), ()) for t, e in zip(texts, encoded)]
                columns |= {name: pa.array([x[i] for x in both], pa.list_(pa.int32())) for i, name in enumerate(("token_start", "token_end"))}
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, ids array<int>" + ", token_start array<int>, token_end array<int>" * spans
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Append ``decoded`` (binary) to rows that hold ``ids``; null ids decode to no bytes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(tokenizer_json)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [x.values.to_numpy(zero_copy_only=False) if x.is_valid else np.empty(0, np.int32) for x in lists.slice(start, 256)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([vocabulary.decode(ids) for ids in rows], pa.binary())], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")
