"""Groups of nearly equal documents, by similarity sketches, banding and exact comparison of word sets.

A document's set holds its distinct runs of ``words`` consecutive lower-cased
words. Two documents are linked when their sets share at least ``similarity``
of their union; linked documents, directly or through others, form a group.

1. Documents with equal sets fall into one class; only classes are compared.
2. A class gets a sketch of ``BINS`` values. In round after round every element is hashed
   to a random bin and a value there, and the bin keeps its smallest; later rounds
   only fill empty bins, and bins still empty after ``BINS`` rounds get one round of their own.
   So every bin fills, small sets included, and the share of equal bins of two
   sketches concentrates around the similarity of the sets.
3. Bands of the sketch are bucket keys. Every class is compared with the
   first of each of its buckets, and the links found join classes to groups.
4. Buckets that still hold several groups are compared in blocks: first by sketch, to find the rows
   with a possible partner in another group, then those rows by their full sets. Only links are passed on, not pairs.

The number of values in a band is the largest with which a pair at the limit is missed
with a chance under ``MISS``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from settlekit.llm.components import connected_components
from settlekit.llm.tables import ROW_KEY, keyed, slices, stored
from settlekit.llm.words import NOT_SPACE, find_words, hash_sequences, hash_words, mix

BINS = 192
MISS = 1e-6
#: Rows of a bucket, and elements of their sets, that a task holds at a time for each side of a comparison.
BLOCK_ROWS, BLOCK_ELEMENTS = 2048, 4_000_000
#: Standard deviations that the estimate of a linked pair may lie below the limit.
MARGIN = 5.0
_BLOCK = ("bucket", "left", "right")
_EMPTY = np.iinfo(np.uint64).max


def rows_per_band(similarity: float, bins: int = BINS) -> int:
    """Most values a band may have so that a pair at ``similarity`` shares no band with a chance under ``MISS``."""
    fits = [r for r in range(1, 33) if (1 - similarity**r) ** (bins // r) < MISS]
    return max(fits, default=1)


def word_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one run, one without words none."""
    return np.unique(hash_sequences(hash_words(*find_words(text, NOT_SPACE)), words))


def sketch(elements: np.ndarray, bins: int = BINS) -> np.ndarray:
    """``bins`` values of a non-empty set of hashes; two sets agree in a bin with a chance of their similarity."""
    out = np.full(bins, _EMPTY, dtype=np.uint64)
    step = int(np.clip(6 * bins // len(elements), 1, bins))
    done = 0
    while done < bins and (out == _EMPTY).any():
        rounds = np.arange(done, min(bins, done + step), dtype=np.uint64)
        hashed = mix(elements[None, :] + mix(rounds)[:, None])
        place = ((hashed >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
        value = (rounds[:, None] << np.uint64(32)) | (hashed & np.uint64(0xFFFFFFFF))
        np.minimum.at(out, place.ravel().astype(np.int64), value.ravel())
        done += step
    for place in np.flatnonzero(out == _EMPTY):
        own_round = np.uint64(bins + place)
        hashed = mix(elements + mix(np.array([own_round]))) & np.uint64(0xFFFFFFFF)
        out[place] = (own_round << np.uint64(32)) | hashed.min()
    return out


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit bucket key for each full band of ``rows`` values."""
    bands = len(values) // rows
    table = values[: bands * rows].reshape(bands, rows)
    key = mix(np.arange(bands, dtype=np.uint64))
    for column in table.T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


def _signatures(words: int, rows: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("row_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            out = []
            for text in part.column("text"):
                elements = word_set(text.as_py(), words)
                if not len(elements):
                    out.append((0, None, None, None))
                    continue
                values = sketch(elements)
                out.append((len(elements), _set_id(elements), band_keys(values, rows).view(np.int64), mix(values).astype("<u2").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row_id"), *(pa.array(c, type=f.type) for c, f in zip(zip(*out), list(schema)[2:]))],
                schema=schema,
            )

    return run


def _set_id(elements: np.ndarray) -> bytes:
    """128 bits that tell one set from another."""
    return np.array([elements.sum(), mix(elements).sum()], dtype=">u8").tobytes()


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [word_set(t.as_py(), words) for t in part.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_set_id, sets), type=pa.binary()), pa.array([s.view(np.int64) for s in sets], type=pa.list_(pa.int64()))],
                names=["set_id", "elements"],
            )

    return run


def _shared(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many elements each of ``others`` has in common with ``one``; all are sorted and not empty."""
    joined = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, joined), len(one) - 1)] == joined
    return np.add.reduceat(found, np.cumsum([0, *map(len, others[:-1])]), dtype=np.int64)


def _compare_blocks(similarity: float, exact: bool):
    """Compare the rows of each bucket block, which follow each other in the task.

    A pair counts if its groups differ, its sketches could belong to linked sets, and this bucket's band is the first that both
    share. Without ``exact``, the rows with such a partner are returned. With it, the pairs are confirmed on their full sets;
    a link joins two groups at once, so a block has fewer links than rows.
    """
    least = similarity - MARGIN * (similarity * (1 - similarity) / BINS) ** 0.5
    percent = round(similarity * 100)

    def of_block(rows: pa.Table) -> list[pa.RecordBatch]:
        _, group = np.unique(np.array(rows.column("root").to_pylist(), dtype=object), return_inverse=True)
        side, band = rows.column("side").to_numpy(), rows.column("band")[0].as_py()
        values = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), dtype="<u2").reshape(-1, BINS)
        keys = np.array(rows.column("bands").to_pylist(), dtype=np.int64)[:, :band]
        # The columns hold signed numbers, but the sets are sorted as unsigned ones.
        sets = [np.asarray(x.values).view(np.uint64) for x in rows.column("elements")] if exact else []
        right = np.flatnonzero(side != 1)
        partnered = np.zeros(len(side), dtype=bool)
        links: list[tuple[int, int]] = []
        for i in np.flatnonzero(side != 2).tolist():
            other = right[(group[right] != group[i]) & ((side[right] == 2) | (right > i))]
            other = other[(values[other] == values[i]).mean(axis=1) >= least]
            other = other[~(keys[other] == keys[i]).any(axis=1)]
            if not len(other):
                continue
            if not exact:
                partnered[i] = partnered[other] = True
                continue
            n = _shared(sets[i], [sets[j] for j in other])
            total = len(sets[i]) + np.array([len(sets[j]) for j in other])
            for j in other[100 * n >= percent * (total - n)].tolist():
                if group[i] != group[j]:
                    links.append((i, j))
                    group[group == group[j]] = group[i]
        if not exact:
            return rows.filter(pa.array(partnered)).combine_chunks().to_batches()
        ids = rows.column("set_id").combine_chunks()
        pairs = [ids.take(pa.array(x, type=pa.int64())) for x in ([i for i, _ in links], [j for _, j in links])]
        return [pa.RecordBatch.from_arrays(pairs, names=["a", "b"])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in _BLOCK], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                key = keys[start].tolist()
                if held and key != current:
                    yield from of_block(pa.Table.from_batches(held))
                    held = []
                current = key
                held.append(batch.slice(start, end - start))
        if held:
            yield from of_block(pa.Table.from_batches(held))

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    limit = round(similarity * 100)
    both = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("elements").alias("x")), "a").join(
        sets.select(F.col("set_id").alias("b"), F.col("elements").alias("y")), "b"
    )
    shared = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("n"), (F.size("x") + F.size("y")).alias("total"))
    return shared.where(F.expr(f"100 * n >= {limit} * (total - n)")).select("a", "b")


def near_copy_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group of every row of ``docs`` (``doc_id`` long, ``text`` string; other columns are ignored).

    Returns ``doc_id``, ``n_shingles`` (size of the word set), ``component_id``
    (smallest ``doc_id`` of the group) and ``kept`` (the row stands for its group).
    ``similarity`` counts in whole percent.

    A null, empty or blank text has no words: its row is a group of its own. A
    null ``doc_id`` is never the smallest of a group that has others. Rows that
    repeat a ``doc_id`` each get the group of their own text. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = rows_per_band(similarity)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("row_id", F.coalesce("doc_id", F.xxhash64("text")))
    signed = stored(
        texts.mapInArrow(_signatures(words, rows), "doc_id long, row_id long, n_shingles long, set_id binary, bands array<long>, sketch binary"), "signatures"
    )
    classes = stored(
        signed.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.min("row_id").alias("row_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
        "classes",
    )

    entries = classes.select("set_id", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    size = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_ELEMENTS)).alias("blocks")
    buckets = entries.groupBy("bucket").agg(F.min("set_id").alias("first"), F.count("*").alias("n"), size).where("n > 1")
    entries = stored(entries.join(buckets, "bucket").select("bucket", "band", "set_id", "first", "blocks"), "buckets")
    sources = classes.join(entries.select("set_id"), "set_id", "left_semi").select("row_id")
    sets = stored(texts.join(sources, "row_id", "left_semi").select("text").mapInArrow(_sets(words), "set_id binary, elements array<long>"), "word-sets")

    pairs = entries.where("set_id != first").select(F.col("set_id").alias("a"), F.col("first").alias("b")).distinct()
    links = stored(_confirmed(pairs, sets, similarity), "near-links")
    roots = connected_components(links)

    labelled = entries.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    mixed = labelled.groupBy("bucket").agg((F.min("root") != F.max("root")).alias("mixed")).where("mixed").select("bucket")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    spread = (
        labelled.join(mixed, "bucket")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "bucket",
            F.least("own", "other").alias("left"),
            F.greatest("own", "other").alias("right"),
            F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
            "band",
            "set_id",
            "root",
        )
        .join(classes.select("set_id", "sketch", "bands"), "set_id")
    )
    kinds = "bucket long, left long, right long, side int, band int, set_id binary, root binary, sketch binary, bands array<long>"
    together = lambda df: df.repartition(*_BLOCK).sortWithinPartitions(*_BLOCK)
    columns = [c.split()[0] for c in kinds.split(", ")]
    close = stored(together(spread.select(columns)).mapInArrow(_compare_blocks(similarity, exact=False), kinds), "close-rows")
    close = close.join(sets.dropDuplicates(["set_id"]), "set_id").select(*columns, "elements")
    found = together(close).mapInArrow(_compare_blocks(similarity, exact=True), "a binary, b binary")
    links = links.union(found)
    roots = connected_components(links)

    named = classes.select("set_id", "first_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(named.join(smallest, "root").select("set_id", "component_id"), "groups")
    out = signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    group = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", group.alias("component_id"), F.col("doc_id").eqNullSafe(group).alias("kept"))


def drop_near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row of ``docs`` for each group of near copies, that with the smallest ``doc_id``; all columns stay.

    A null ``doc_id`` stays only in a group without others. Rows that repeat a ``doc_id`` are judged by their own texts.
    """
    rows = keyed(docs)
    groups = near_copy_groups(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), words, similarity)
    groups = groups.select(F.col("doc_id").alias(ROW_KEY), "component_id").join(rows.select(ROW_KEY, F.col("doc_id").cast("long").alias("doc_id")), ROW_KEY)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)).alias("first")
    stay = groups.groupBy("component_id").agg(first).select(F.col(f"first.{ROW_KEY}").alias(ROW_KEY))
    return rows.join(stay, ROW_KEY, "left_semi").select(docs.columns)
