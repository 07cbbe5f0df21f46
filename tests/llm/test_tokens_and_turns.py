"""Token counts, token alignment and conversation repair against plain Python and the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridops.llm.conversation_repair import cheapest_edits, repair
from gridops.llm.token_alignment import token_overlaps
from gridops.llm.token_counts import MergeCounter, count_tokens

DOCS = "key string, text string, doc_id long, ids string, row string, pair long, n_tokens long"
# Made-up texts: null, empty, white space, special tokens written out, rare white space, split characters, one very long word.
TEXTS = [None, "", " ", "\n", "word", "word", " two  spaces ", "<|endoftext|> <s>a</s>", "Ünï code 日本語 😀", "a▁b", "İstanbul ΑΣ", "don't, 'RE!", "ha" * 20000, "the cat. " * 3000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [("k", t, None if i == 3 else i // 2, "x", "y", 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def test_merge_counts_equal_the_library(spark, odd_docs):
    from tokenizers import Tokenizer

    spec = tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
    library = Tokenizer.from_str(spec)
    tokens = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    expected = sorted((i // 2 if i != 3 else -1, len((t or "").encode()), tokens(t), tokens(t) > 100) for i, t in enumerate(TEXTS))
    assert sorted(map(tuple, count_tokens(odd_docs, spec, limit=100).fillna(-1, "doc_id").collect())) == expected
    assert count_tokens(odd_docs.limit(0), spec).collect() == []
    counter, rng = MergeCounter(spec), random.Random(1)
    pieces = [*"a  \n.,'É1!\t\0\x85\xa0İΣσ²", "'s", "<|endoftext|>", "<|", "日", "é", "the", "ing"]  # made-up pieces of text
    import pyarrow as pa

    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 15))) for _ in range(3000)]
    assert counter.texts(pa.array(texts)).tolist() == [tokens(t) for t in texts]


def overlaps(texts):
    """The alignment of every text by comparing byte ranges of all tokens, with both libraries' own ids."""
    import sentencepiece
    from tokenizers import Tokenizer

    from gridops.llm.byte_bpe import byte_table

    first = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=str(tokenizer_file("piece_bpe_32k.model")))
    table = byte_table()
    found = []
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        bytes_a = [bytes(table[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(([], [], [], ""))
            continue
        ends = lambda parts: [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        links = [(x, y) for x, ea, la in zip(a, ends_a, map(len, bytes_a)) for y, eb, lb in zip(b, ends_b, map(len, bytes_b)) if ea - la < eb and eb - lb < ea]
        groups, start = [], 0
        for end in sorted({*ends_a} & {*ends_b}):
            side = lambda ids, ends: ",".join(str(i) for i, e in zip(ids, ends) if start < e <= end)
            groups.append(f"{side(a, ends_a)}|{side(b, ends_b)}")
            start = end
        found.append((a, b, links, ";".join(groups)))
    counts = Counter(link for *_, links, _ in found for link in links)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    for a, b, links, groups in found:
        best = sum(counts[link] == most[link[1]] for link in links)
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        yield len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), best, sum(counts[link] for link in links), digest


@pytest.mark.parametrize("max_rows", [0, 1_000_000])
def test_overlaps_equal_a_comparison_of_all_tokens(spark, odd_docs, max_rows):
    spec, model = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8"), tokenizer_file("piece_bpe_32k.model").read_bytes()
    short = odd_docs.where("text is null or length(text) < 1000").unionAll(odd_docs.where("length(text) > 1000").withColumn("text", F.substring("text", 1, 400)))
    expected = sorted(overlaps([r.text for r in short.collect()]))
    rows = token_overlaps(short, spec, model, max_broadcast_rows=max_rows).collect()
    assert sorted(tuple(r)[1:] for r in rows) == expected
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in short.collect())
    assert token_overlaps(odd_docs.limit(0), spec, model).collect() == []


def test_long_runs_are_repaired_like_single_rows():
    assert cheapest_edits([]) == (0, "")
    assert cheapest_edits(["fu"]) == (2, "D")
    assert cheapest_edits(["fu", "fa"]) == (0, "KK")
    assert cheapest_edits(["fs"]) == (2, "D")
    assert cheapest_edits(["fu"] * 5000) == (2500, "KR" * 2500)
    assert cheapest_edits(["fs", *["ba"] * 3001, "fu", "ta"]) == (6002 + 4, "R" + "D" * 3001 + "RD")


def test_repair_of_odd_conversations(spark):
    # Made-up turns: nulls, a role without a name, rows of one turn, a conversation without rows, a null id.
    rows = [
        (1, 0, "system", "Be kind.", True, "x"), (1, 1, "user", "Hi!", True, "x"), (1, 3, "assistant", "Hello.", True, "x"),
        (2, None, None, None, True, "x"), (2, 5, "", "What?", True, "x"), (2, 5, "user", "What?", True, "x"),
        (3, 0, "user", "gone", False, "x"), (None, 0, "user", "a", True, "x"), (None, 0, "user", "a", None, "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, there boolean, place string")
    found = {r.conv_id: tuple(r)[1:] for r in repair(turns, present=F.col("there")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (1, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
        2: (0, 1, 0, 0, 2, 4, "DRR", digest("user:What?\nassistant:What?")),
        3: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 1, 0, 2, "D", digest("")),
    }
    assert repair(turns.limit(0)).collect() == []
