"""Statistics of whole texts as Spark column expressions, without Python on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """What ASCII white space separates; no words for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def count_chars(text: Column, others: str) -> Column:
    """Code points that are not in the character class ``others``."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), f"{others}+", "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words in windows of three that occur twice or more, the first occurrence included.

    Each window is one long: the lower bits of its hash, then its place. Sorting brings equal windows
    together, so the cost is that of a sort, also for very long and very repetitive texts. Windows that
    agree in these bits are compared by their whole hashes.
    """
    shift = lambda name, x, by: F.call_function(name, x, by)
    place_bits = lambda w: F.length(F.bin(F.size(w).cast("long")))

    def windows(w: Column) -> Column:
        window = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        keys = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: shift("shiftleft", window(i), place_bits(w)).bitwiseOR(i.cast("long")))
        place = lambda key: key.bitwiseAND(shift("shiftleft", F.lit(1).cast("long"), place_bits(w)) - 1).cast("int")
        maybe = bind(F.sort_array(keys), lambda k: again(k, lambda x: shift("shiftright", x, place_bits(w))))
        hashed = F.transform(maybe, lambda x: F.struct(window(place(x)).alias("hash"), place(x).alias("place")))
        return covered(bind(F.sort_array(hashed), lambda k: again(k, lambda x: x["hash"])))

    def again(keys: Column, value: Callable[[Column], Column]) -> Column:
        same = lambda a, b: F.coalesce(value(a) == value(b), F.lit(False))
        return F.filter(keys, lambda x, i: same(x, F.get(keys, i - 1)) | same(x, F.get(keys, i + 1)))

    def covered(found: Column) -> Column:
        places = F.array_sort(F.transform(found, lambda x: x["place"].cast("long")))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
        step = lambda a, p: F.struct((a["n"] + p + 3 - F.greatest(p, a["end"])).alias("n"), (p + 3).alias("end"))
        return F.aggregate(places, start, step, lambda a: a["n"])

    return bind(words, lambda w: F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(windows(w)))
