"""Cut documents into prefix, middle and suffix at token borders and reorder the parts, so that a model learns to fill gaps.

The token ends of a text are kept as a compressed set of numbers in the manner of Roaring bitmaps, which finds the end of the n-th
token without walking over the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from settlekit.llm.tables import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Values up to which a container is a plain array; a bitmap of 65536 bits takes as many bytes.
ARRAY_VALUES = 4096


class ArrayContainer:
    """Few values, in order."""

    def __init__(self, low: np.ndarray):
        self._low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self._low[rank])


class RunContainer:
    """Values in runs of consecutive numbers: each run's first value and the count of values before it."""

    def __init__(self, low: np.ndarray, first: np.ndarray):
        self._start, self._before = low[first].astype(np.uint16), first

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self._before, rank, side="right")) - 1
        return int(self._start[run]) + rank - int(self._before[run])


class BitmapContainer:
    """Many values: one bit each, and the count of bits before every block of 64."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << 16, dtype=np.uint8)
        bits[low] = 1
        self._bits = np.packbits(bits, bitorder="little")
        counts = bits.reshape(-1, 64).sum(axis=1)
        self._before = np.cumsum(counts) - counts

    def select(self, rank: int) -> int:
        block = int(np.searchsorted(self._before, rank, side="right")) - 1
        inside = np.flatnonzero(np.unpackbits(self._bits[8 * block : 8 * block + 8], bitorder="little"))
        return 64 * block + int(inside[rank - int(self._before[block])])


def _container(low: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
    """The smallest container for values below 65536, given in order."""
    first = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 2 * len(first) < min(len(low), ARRAY_VALUES):
        return RunContainer(low, first)
    return ArrayContainer(low) if len(low) <= ARRAY_VALUES else BitmapContainer(low)


class BoundarySet:
    """A set of whole numbers of at least 0, split by their upper bits into containers of at most 65536 values."""

    def __init__(self, values: np.ndarray):
        """``values`` are distinct and in order."""
        high = values >> 16
        first = np.flatnonzero(np.diff(high, prepend=-1))
        self._high = high[first]
        self._containers = [_container(part & 0xFFFF) for part in np.split(values, first[1:])] if len(values) else []
        #: Number of values up to the end of each container.
        self._total = np.append(first[1:], len(values))

    def __len__(self) -> int:
        return int(self._total[-1])

    def select(self, rank: int) -> int:
        """The value with ``rank`` smaller ones in the set."""
        i = int(np.searchsorted(self._total, rank, side="right"))
        return (int(self._high[i]) << 16) + self._containers[i].select(rank - (int(self._total[i - 1]) if i else 0))


def token_ends(text: str) -> BoundarySet:
    """Offsets in code points at which the tokens of ``text`` end.

    A token is a word with the white space before it, or white space at the text's end: ``[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+|[\\x20\\x09-\\x0D]+``.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = ~space
    ends[:-1] &= space[1:]
    ends[-1:] = True
    return BoundarySet(np.flatnonzero(ends) + 1)


def transform_text(doc_id: int | None, text: str, seed: int, share: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of tokens, form, code points of prefix and middle, and the new text. Only ``seed`` and ``doc_id`` decide by chance."""
    ends = token_ends(text)
    n = len(ends)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= share:
        return n, "plain", None, None, text
    a, b = (ends.select(cut - 1) if cut else 0 for cut in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """Reorder ``share`` percent of the rows of ``docs`` (``doc_id`` long, ``text`` string; other columns are ignored).

    Returns ``doc_id``, ``n`` (tokens of the text), ``form``, ``prefix_chars`` and ``middle_chars`` (code points) and ``output``. The form is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle; ``suffix_first`` percent of the reordered) or ``plain`` (unchanged, both lengths null).

    Both cuts fall between tokens, at random places that depend on ``seed`` and ``doc_id`` only, so repeated ids are cut alike by rank. Empty texts and
    texts that hold one of the marks stay plain. A null text counts as empty; a null ``doc_id`` draws as a value of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for part in slices(batches):
            ids = part.column("doc_id")
            found = [transform_text(i, t or "", seed, share, suffix_first) for i, t in zip(ids.to_pylist(), part.column("text").to_pylist())]
            columns = [pa.array(c, type=t) for c, t in zip(zip(*found), types)]
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from a transformed one and its form."""
    parts = F.split(output, "<[PSM]>", 4)  # nothing before the first mark, then the three parts in the order of the form
    part = lambda i: F.get(parts, F.lit(i))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)
