"""Find and remove benchmark passages in training texts, with SQL functions only.

Benchmark items are cut into windows of words. A training text is scanned window by window
only if it holds a marker, the longest word of some benchmark window; a text without any marker
cannot hold a whole window. Windows are compared as text, so a hit is a real one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclake.llm.tables import written

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LARGEST_SENT = 64 << 20  # bytes of windows that are sent to every task

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is.

    ``lower`` is far cheaper than ``translate`` and does the same to a text that is all ASCII.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _words(text: Column) -> Column:
    return F.coalesce(F.array_remove(F.split(normalised(text), BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _windows(words: Column, size: Column) -> Column:
    """(pos, len, window) of every run of ``size`` words."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1),
        lambda i: F.struct(i.alias("pos"), size.alias("len"), F.array_join(F.slice(words, i, size), " ").alias("window")))
    ).otherwise(F.array().cast("array<struct<pos:int,len:int,window:string>>"))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text", n: int = 10) -> DataFrame:
    """(window, len, items, marker) of every distinct window; a shorter item is one window."""
    words = benchmark.select(F.col(item).cast("string").alias("item"), _words(F.col(text)).alias("w")).where("size(w) > 0")
    longest = F.array_max(F.transform(F.split("window", " "), lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]
    return (words.select("item", F.explode(_windows(F.col("w"), F.least(F.size("w"), F.lit(n)))).alias("x"))
            .select("item", "x.window", "x.len").groupBy("window", "len").agg(F.collect_set("item").alias("items"))
            .withColumn("marker", longest))


def find_contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", n: int = 10, largest_sent: int = LARGEST_SENT) -> DataFrame:
    """Per document: its words, the words hit by a benchmark window, and the items found.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. A
    null or empty text has no words; items without words are never found; equal items are all
    reported. Returns (key, n_words, n_hit, n_items, items, hits, contaminated), one row per
    document, where ``hits`` lists the covered word numbers from 1.

    The benchmark's windows are sent to every task if they hold at most ``largest_sent`` bytes.
    Those of a larger benchmark are joined with the windows of all texts in a shuffle.
    """
    windows = written(benchmark_windows(benchmark, item, text, n), "benchmark_windows")
    lengths = sorted(r[0] for r in windows.select("len").distinct().collect())
    sent = windows.agg(F.coalesce(F.sum(F.octet_length("window")), F.lit(0))).first()[0] <= largest_sent
    marked, known, window = F.lit(True), windows.drop("marker"), F.col("x.window")
    if sent:
        known = F.broadcast(known)
        markers = sorted(r[0] for r in windows.select("marker").distinct().collect())
        marked = F.arrays_overlap("w", F.lit(markers)) if markers else F.lit(False)
    else:
        # Texts without windows are spread over all tasks by a window that no benchmark holds.
        window = F.coalesce(window, F.concat(F.lit("\0"), F.col("r").cast("string")))
    none = F.array().cast("array<struct<pos:int,len:int,window:string>>")
    scanned = F.flatten(F.array(*[_windows(F.col("w"), F.lit(k)) for k in lengths])) if lengths else none
    rows = (documents.select(F.col(key).alias("k"), F.monotonically_increasing_id().alias("r"), _words(F.col(text)).alias("w"))
            .select("k", "r", F.size("w").cast("bigint").alias("n_words"),
                    F.explode_outer(F.when(marked, scanned)).alias("x"))
            .select("k", "r", "n_words", "x.pos", window.alias("window")))
    hits = rows.join(known, "window", "left")
    covered = F.array_sort(F.array_distinct(F.flatten(F.transform(
        "h", lambda x: F.sequence(x["pos"], x["pos"] + x["len"] - 1)))))
    return (hits.groupBy("k", "r", "n_words")
            .agg(F.collect_list(F.when(F.col("len").isNotNull(), F.struct("pos", "len"))).alias("h"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select(F.col("k").alias(key), "n_words", F.size(covered).cast("bigint").alias("n_hit"),
                    F.size("items").cast("bigint").alias("n_items"), "items", covered.alias("hits"),
                    (F.size("h") > 0).alias("contaminated")))


def remove_spans(documents: DataFrame, found: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without the words that ``found`` lists; a text that was hit keeps its other
    words, joined by spaces. Keys must be unique."""
    raw = F.regexp_extract_all(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))
    kept = F.filter(F.transform(raw, lambda w, i: F.when(~F.array_contains("_hits", i + 1), w)), lambda w: w.isNotNull())
    hits = found.where("contaminated").select(F.col(key).alias("_k"), F.col("hits").alias("_hits"))
    cleaned = F.when(F.col("_hits").isNull(), F.col(text)).otherwise(F.array_join(kept, " "))
    return documents.join(hits, documents[key] == hits["_k"], "left").withColumn(text, cleaned).select(*documents.columns)
