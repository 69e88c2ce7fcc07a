"""Passages that a document repeats from an earlier one, found from shared anchors and extended to whole repeats.

A window is ``length`` consecutive words. It is a repeat if the same words also stand in a document with a smaller ``doc_id``.

1. Winnowing picks one anchor of every window: the run of about a third of its words with the smallest hash. Equal windows
   have equal anchors at equal places, and neighbouring windows mostly share one, so a text has about one anchor in 16 words.
2. Each anchor is extended both ways, over all windows that picked it. Where such a stretch is in two documents as a whole, all its
   windows are repeats in every document but the first. This settles the inside of passages.
3. Where documents share an anchor but not the stretch around it, a passage begins or ends near it. There the first document of
   each stretch is compared window by window.
4. Repeated windows that overlap or touch are one repeat, as long as it can be.

Documents are never paired with each other: every step compares each of them with the first that holds the same words. A
passage in a third of all documents costs one row for each of its anchors and documents.

Stretches and windows are told apart by 128 bits of hashes, half of them from the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from settlekit.llm.tables import slices, stored
from settlekit.llm.words import AS_WRITTEN, NOT_SPACE, find_words, hash_words, mix

_FACTOR = 0x9E3779B97F4A7C17
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_TEXT = ["place", "text_key"]


class WordHashes:
    """Hashes of any runs of consecutive words of a text, each in constant time."""

    def __init__(self, text: str | None):
        words = hash_words(*find_words(text, NOT_SPACE, AS_WRITTEN))
        self.n = len(words)
        factors = np.cumprod(np.full(self.n, _FACTOR, dtype=np.uint64))
        self._before = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * factors, dtype=np.uint64)])
        self._shift = np.cumprod(np.full(self.n + 1, _INVERSE, dtype=np.uint64))

    def of_runs(self, first: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Hash of the words from each ``first`` up to, not including, ``after``."""
        return mix((self._before[after] - self._before[first]) * self._shift[first])


def find_stretches(hashes: WordHashes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text in order: their hash, the hash of the stretch of all windows that picked one, its first word and the number of these windows."""
    choices = 1 << max(0, (2 * length // 3).bit_length() - 1)
    words = length - choices + 1
    starts = np.arange(max(0, hashes.n - words + 1) if hashes.n >= length else 0)
    least, at = hashes.of_runs(starts, starts + words), starts
    span = 1
    while span < choices and len(at):  # smallest hash among 2, 4, 8, ... neighbours; of equal ones the first
        left = least[:-span] <= least[span:]
        least, at = np.where(left, least[:-span], least[span:]), np.where(left, at[:-span], at[span:])
        span *= 2
    first = np.flatnonzero(np.diff(at, prepend=-1))
    windows = np.diff(first, append=len(at))
    return least[first], hashes.of_runs(first, first + windows + length - 1), first, windows


def _list_column(counts: list[int], columns: dict[str, np.ndarray]) -> pa.Array:
    """One list of structs per row, from the columns of all rows one after the other."""
    values = pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), type=pa.int32()), values)


def _winnow(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [find_stretches(WordHashes(text), length) for text in part.column("text").to_pylist()]
            anchor, stretch, first, windows = (np.concatenate(c) for c in zip(*found))
            columns = {"anchor": anchor.view(np.int64), "stretch": stretch.view(np.int64), "first": first.astype(np.int32), "windows": windows.astype(np.int32)}
            runs = _list_column([len(f[0]) for f in found], columns)
            yield pa.RecordBatch.from_arrays([part.column("place"), part.column("text_key"), runs], names=[*_TEXT, "runs"])

    return run


def _hash_windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for place, text_key, text, torn in zip(*(part.column(c).to_pylist() for c in (*_TEXT, "text", "torn"))):
                hashes = WordHashes(text)
                n = np.array([t["windows"] for t in torn])
                first = np.repeat([t["first"] for t in torn], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                anchors = np.repeat([t["anchor"] for t in torn], n)
                columns = [np.full(len(first), place), np.full(len(first), text_key), anchors, hashes.of_runs(first, first + length).view(np.int64), first.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*_TEXT, "anchor", "window", "first"])

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        counts, repeats, kept = [], [], []
        for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
            words, merged = (text or "").encode("utf-8", "surrogatepass").split(), []  # bytes split at ASCII white space only
            for first, after in sorted((s["first"], s["after"]) for s in spans or []):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(after, merged[-1][1])
                else:
                    merged.append([first, after])
            edges = [0, *(edge for span in merged for edge in span), len(words)]
            counts.append(len(words))
            repeats.append(merged)
            kept.append(b" ".join(w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]).decode("utf-8", "surrogatepass"))
        columns = [part.column("doc_id"), pa.array(counts, type=pa.int64()), pa.array(repeats, type=pa.list_(pa.list_(pa.int64()))), pa.array(kept, type=pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "repeats", "kept_text"])


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every row of ``docs`` (``doc_id`` long, ``text`` string; other columns are ignored) without the words it repeats from earlier documents.

    Words are ``[^\\x20\\x09-\\x0D]+``, compared as written. Returns ``doc_id``, ``n_words``, ``repeats`` (first word and the word after the last
    of every repeat, in order and apart from each other) and ``kept_text`` (the other words, joined by one space).

    Null and empty texts have no words; texts shorter than ``length`` words repeat nothing. Rows that share a ``doc_id`` are one place: they
    repeat nothing from each other. A null ``doc_id`` comes after all others. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumns({"place": F.coalesce("doc_id", F.lit((1 << 63) - 1)), "text_key": F.xxhash64("text")})
    run = "anchor: long, stretch: long, first: int, windows: int"
    winnowed = stored(texts.select(*_TEXT, "text").mapInArrow(_winnow(length), f"place long, text_key long, runs array<struct<{run}>>"), "anchors")
    found = winnowed.select(*_TEXT, F.inline("runs"))
    earliest, latest = F.min("place").alias("earliest"), F.max("place").alias("latest")
    span = lambda words: F.struct("first", (F.col("first") + words).alias("after"))

    stretches = stored(found.groupBy("anchor", "stretch").agg(earliest, latest), "stretches")
    torn = stretches.groupBy("anchor").agg(F.count("*").alias("n"), F.min("earliest").alias("a"), F.max("latest").alias("b")).where("n > 1 AND a < b")
    shared = stretches.join(torn.select("anchor", F.lit(True).alias("is_torn")), "anchor", "left").where("earliest < latest OR is_torn").drop("latest")
    passages = found.join(shared, ["anchor", "stretch"]).where("place > earliest OR is_torn").groupBy(_TEXT).agg(
        F.collect_list(F.when(F.col("place") > F.col("earliest"), span(F.col("windows") + length - 1))).alias("spans"),
        F.collect_list(F.when(F.col("place") == F.col("earliest"), F.struct("anchor", "first", "windows"))).alias("torn"),
    )
    passages = stored(passages, "passages")

    torn = texts.select(*_TEXT, "text").join(passages.where(F.size("torn") > 0).select(*_TEXT, "torn"), _TEXT)
    windows = stored(torn.mapInArrow(_hash_windows(length), "place long, text_key long, anchor long, window long, first int"), "windows")
    shared = windows.groupBy("anchor", "window").agg(earliest, latest).where("earliest < latest").drop("latest")
    ends = windows.join(shared, ["anchor", "window"]).where("place > earliest").select(*_TEXT, span(F.lit(length)).alias("span"))
    spans = passages.select(*_TEXT, F.explode("spans").alias("span")).union(ends).groupBy(_TEXT).agg(F.collect_list("span").alias("spans"))
    spans = stored(spans, "repeats")
    return texts.join(spans, _TEXT, "left").select("doc_id", "text", "spans").mapInArrow(_remove, "doc_id long, n_words long, repeats array<array<long>>, kept_text string")
