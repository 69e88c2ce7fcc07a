"""Pack documents into as few training sequences of fixed length as possible.

Only the number of pieces of each length matters for the plan, so it is made from one count per
length, at most ``capacity`` numbers however large the corpus is:

1. Linear grouping: large lengths are sorted and cut into groups of equal size, and each is rounded up to its group's largest.
2. With few sizes left, sequences are filled one kind at a time: the largest size that remains, with the other sizes that fill the
   rest best (a bounded knapsack), as often as the counts allow.
3. The actual lengths take the places of the rounded ones, which frees some room.
4. Small pieces go where they leave the least room, largest first; new sequences open only when none has room.

The plan lists runs of equal sequences. The pieces of a length are numbered, and
number and length give each piece its place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from settlekit.llm.encode import text_encoder
from settlekit.llm.numbering import numbered
from settlekit.llm.tables import slices, stored

#: Groups of large lengths, and the part of a sequence up to which a length is small.
GROUPS, SMALL = 128, 1 / 8
#: Blocks in which the pieces of one length are numbered.
BLOCKS = 256


def _best_fill(room: int, sizes: list[int], left: list[int]) -> list[int]:
    """How many of each size fill ``room`` best."""
    reach = [-1] * (room + 1)  # the last size used to reach a sum; -2 for the empty sum
    reach[0] = -2
    for i, size in enumerate(sizes):
        used = [0] * (room + 1)
        for total in range(size, room + 1):
            if reach[total] == -1 and reach[total - size] != -1 and used[total - size] < left[i]:
                reach[total], used[total] = i, used[total - size] + 1
    total = max(t for t in range(room + 1) if reach[t] != -1)
    counts = [0] * len(sizes)
    while total:
        counts[reach[total]] += 1
        total -= sizes[reach[total]]
    return counts


def _configurations(sizes: list[int], counts: list[int], capacity: int) -> Iterator[tuple[list[int], int]]:
    """Kinds of sequences, as the group of each place, and how often each is used. Sizes come largest first."""
    left = list(counts)
    for i, size in enumerate(sizes):
        while left[i]:
            left[i] -= 1
            fill = _best_fill(capacity - size, sizes, left)
            left[i] += 1
            fill[i] += 1
            times = min(left[g] // n for g, n in enumerate(fill) if n)
            for g, n in enumerate(fill):
                left[g] -= n * times
            yield [g for g, n in enumerate(fill) for _ in range(n)], times


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length from 1 to ``capacity``.

    Returns rows (length, first number, first sequence, offset): the pieces of this length from this number on
    go to consecutive sequences from the first one on, at this offset, until the length's next row.
    """
    large = sorted((l for l in counts if counts[l] and l > capacity * SMALL), reverse=True)
    total = sum(counts[l] for l in large)
    groups: list[list[list[int]]] = []  # per group: runs of [length, first number, count]
    taken = 0
    for l in large:
        number = 0
        while number < counts[l]:
            group = taken * GROUPS // total
            take = min(counts[l] - number, -(-(group + 1) * total // GROUPS) - taken)
            if group >= len(groups) or not groups:
                groups.append([])
            groups[-1].append([l, number, take])
            number, taken = number + take, taken + take
    sizes = [g[0][0] for g in groups]

    # Runs of equal sequences by free room: (number of sequences, [(length, first number), ...]).
    free: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    for places, times in _configurations(sizes, [sum(r[2] for r in g) for g in groups], capacity):
        while times:
            need: dict[int, int] = defaultdict(int)
            for g in places:
                need[g] += 1
            n = max(1, min([times, *(groups[g][0][2] // k for g, k in need.items())]))
            inside = []
            for g in places:
                while not groups[g][0][2]:
                    groups[g].pop(0)
                run = groups[g][0]
                n_here = min(n, run[2])
                inside.append((run[0], run[1]))
                run[1], run[2] = run[1] + n_here, run[2] - n_here
                if not run[2] and len(groups[g]) > 1:
                    groups[g].pop(0)
            free[capacity - sum(l for l, _ in inside)].append((n, inside))
            times -= n

    for l in sorted((l for l in counts if counts[l] and l <= capacity * SMALL), reverse=True):
        number = 0
        room = l
        while number < counts[l]:
            while room < capacity and not free.get(room):
                room += 1
            n, inside = free[room].pop() if free.get(room) else (counts[l] - number, [])
            each = min(room // l, counts[l] - number)
            use = min(n, (counts[l] - number) // each)
            if inside and use < n:
                free[room].append((n - use, [(m, first + use) for m, first in inside]))
            free[room - each * l].append((use, inside + [(l, number + k * use) for k in range(each)]))
            number += each * use

    rows, sequence = [], 0
    for runs in free.values():
        for n, inside in runs:
            offset = 0
            for l, first in inside:
                rows.append((l, first, sequence, offset))
                offset += l
            sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def cut_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Encode whole texts and cut those over ``capacity``; the first piece takes what is over.

    Returns ``doc_id``, ``piece`` from 0, ``start`` in the document, ``length`` and ``ids_crc32``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            encoder, out = text_encoder(tokenizer_path, end_id), []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist())):
                ids = np.frombuffer(ids, dtype=encoder.dtype).astype("<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                out += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(zip(*out), kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Sequence and offset of every piece of ``docs`` (``doc_id`` long, ``text`` string; other columns are ignored).

    Returns the columns of :func:`cut_pieces`, ``sequence_id`` and ``offset``. Sequences are
    filled without gaps from 0. Null and empty texts are pieces of the end id alone. Null and
    repeated ids are allowed: every row is packed. An empty table gives an empty result.
    """
    pieces = stored(cut_pieces(docs, tokenizer_path, end_id, capacity), "pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most ``capacity`` rows
    plan = plan_sequences(counts, capacity)
    # One sorted key for length and number; both fit, as a length takes few bits.
    keys = (plan[:, 0] << 44) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            row = plan[np.searchsorted(keys, (length << 44) + number, side="right") - 1]
            columns = [*batch.columns[:-1], pa.array(row[:, 2] + number - row[:, 1]), pa.array(row[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BLOCKS))
    ranked = numbered(pieces, "length", block, ["doc_id", "piece"], "number").select(*pieces.columns, F.col("number").cast("long").alias("number"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
