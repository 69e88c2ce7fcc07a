"""Find benchmark passages in documents by a search for many strings at once that skips most words.

An item's windows are its runs of ``window`` consecutive words; a shorter item is one window. Windows of equal length share
one search in the manner of Wu and Manber, over words instead of characters:

- For each pair of neighbouring words a shift table says how far the nearest window end can be. A pair that
  is in no window allows a jump of nearly a whole window.
- Where the shift is zero, the pair names a bucket of windows that end with it.
- The words at hand are compared with the bucket's windows in full.

A benchmark is sent to the tasks in parts of at most ``PART_BYTES`` of text. With several parts, documents pass through one search
after the other in the same stage.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from settlekit.llm.tables import ROW_KEY, keyed, slices
from settlekit.llm.words import ALPHANUMERIC, find_words, hash_sequences, hash_words

PART_BYTES = 2 * 1024 * 1024


class WindowSearch:
    """Windows of one length, ready to be searched for."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[int, int] = {}
        self.ends: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))

    def add(self, item: str, words: list[bytes], blocks: list[int]) -> None:
        """Add one window by its words and the hashes of its runs of ``block`` words."""
        for place, block in enumerate(blocks):
            far = len(blocks) - 1 - place
            self.shift[block] = min(far, self.shift.get(block, self.skip))
        self.ends[blocks[-1]][b" ".join(words)].add(item)

    def find(self, text: tuple[np.ndarray, np.ndarray, np.ndarray], blocks: list[int]) -> Iterator[tuple[int, set[str]]]:
        """First word and items of every occurrence in a text, given its words and the hashes of its runs."""
        data, starts, ends = text
        last, shift, skip = self.length - self.block, self.shift, self.skip
        while last < len(blocks):
            move = shift.get(blocks[last], skip)
            if move:
                last += move
                continue
            first = last + self.block - self.length
            words = b" ".join(data[a:b].tobytes() for a, b in zip(starts[first : first + self.length], ends[first : first + self.length]))
            if items := self.ends[blocks[last]].get(words):
                yield first, items
            last += 1


def _runs(hashes: np.ndarray, n: int) -> list[int]:
    return hash_sequences(hashes, n).tolist() if len(hashes) >= n else []


def build_searches(items: list[tuple[str, str | None]], window: int) -> list[WindowSearch]:
    """One search for each length of window that occurs; items without words have none."""
    searches: dict[int, WindowSearch] = {}
    for item, text in items:
        data, starts, ends = find_words(text, ALPHANUMERIC)
        if length := min(window, len(starts)):
            search = searches.setdefault(length, WindowSearch(length))
            words = [data[a:b].tobytes() for a, b in zip(starts, ends)]
            blocks, wide = _runs(hash_words(data, starts, ends), search.block), length - search.block + 1
            for i in range(len(words) - length + 1):
                search.add(item, words[i : i + length], blocks[i : i + wide])
    return list(searches.values())


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where documents repeat windows of ``benchmark`` (``item_id``, ``text``).

    ``docs`` has ``doc_id`` long and ``text`` string; other columns of both are ignored. Returns a row per document: ``doc_id``,
    ``n_words``, ``spans`` (pairs of first word and the word after the last, disjoint and in order) and ``items`` (ids as strings, sorted).

    Null and empty texts have no words. An item with a null id is searched for too and named by an empty string. Repeated
    items count once.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / PART_BYTES))
    entries = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string").alias("text"))
    spans = pa.list_(pa.list_(pa.int64()))

    def search(items: list[tuple[str, str | None]], final: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches = build_searches(items, window)
            for batch in slices(batches):
                n_words, all_spans, all_items = [], [], []
                for text, old_spans, old_items in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "items"))):
                    words = find_words(text, ALPHANUMERIC)
                    hashes = hash_words(*words)
                    runs = {b: _runs(hashes, b) for b in {s.block for s in searches}}
                    found = [(first, s.length, ids) for s in searches for first, ids in s.find(words, runs[s.block])]
                    n_words.append(len(hashes))
                    all_spans.append(_merged(old_spans + [[first, first + n] for first, n, _ in found]))
                    all_items.append(sorted(set(old_items).union(*(ids for _, _, ids in found))))
                columns = [batch.column("doc_id"), pa.array(n_words, type=pa.int64()), pa.array(all_spans, type=spans), pa.array(all_items, type=pa.list_(pa.string()))]
                names = ["doc_id", "n_words", "spans", "items"]
                yield pa.RecordBatch.from_arrays(columns + [batch.column("text")] * (not final), names=names + ["text"] * (not final))

        return run

    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<array<long>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
        F.col("text").cast("string").alias("text"),
    )
    for part in range(parts):
        chosen = entries.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).distinct().collect()  # about PART_BYTES
        final = part == parts - 1
        schema = "doc_id long, n_words long, spans array<array<long>>, items array<string>" + ", text string" * (not final)
        found = found.mapInArrow(search([(r.item_id, r.text) for r in chosen], final), schema)
    return found


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` that repeat no window of the benchmark; all columns stay. Rows are judged one by one, whatever their ``doc_id``."""
    rows = keyed(docs)
    found = find_benchmark_passages(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), benchmark, window)
    leaked = found.where(F.size("spans") > 0).select(F.col("doc_id").alias(ROW_KEY))
    return rows.join(leaked, ROW_KEY, "left_anti").select(docs.columns)
