"""Language of whole texts by multinomial naive Bayes over hashed runs of one to three letters.

Letters are lower-cased and everything else between them counts as one space. The model is one log
probability per bucket and language; a text's score for a language is their sum.

The score tells known languages from each other. Whether a text is in its best language at all shows in its
fit, the mean log probability of its letter runs: labelled documents teach how low that may be, for short texts and long ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from settlekit.llm.tables import slices
from settlekit.llm.words import hash_sequences

BUCKETS = 1 << 15
LENGTHS = (1, 2, 3)
#: Of each language at most about this many labelled documents are learned from, chosen by a hash of their id and text.
TRAINING_DOCS = 20_000
_DRAWS = 1 << 30
#: Letters of a text that are looked up at a time, so that memory does not grow with its letter runs.
BLOCK = 1 << 16
#: Numbers of letter runs at which a text counts as longer; the last is where long texts begin.
SIZES = (16, 64, 256, 1024)
#: Characters of the starts of documents that stand for short texts.
STARTS = (4, 12, 50, 200)
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    #: Log probabilities, one row per bucket and one column per language.
    weights: np.ndarray
    #: Log share of each language in the labelled documents.
    prior: np.ndarray
    #: Lowest fit of a text in the language, one row per size and one column per language; None if not learned.
    limits: np.ndarray | None = None


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_blocks(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of all letter runs of a text, those of about ``BLOCK`` letters at a time; none if it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _letters()[codes]
    if not letter.any():
        return
    codes = np.where(letter, codes, np.uint32(32))[letter | np.concatenate([[False], letter[:-1]])]
    codes = np.concatenate([np.array([32], dtype=np.uint32), codes, np.array([32], dtype=np.uint32)])
    for start in range(0, len(codes), BLOCK):
        for n in LENGTHS:
            part = codes[start : start + BLOCK + n - 1].astype(np.uint64)
            if len(part) >= n:
                yield (hash_sequences(part, n) & np.uint64(BUCKETS - 1)).astype(np.int64)


def letter_runs(text: str) -> np.ndarray:
    """Buckets of all letter runs of a short text."""
    return np.concatenate([np.empty(0, dtype=np.int64), *letter_blocks(text)])


def count_runs(text: str | None) -> np.ndarray:
    """How often each bucket occurs among a text's letter runs."""
    return sum((np.bincount(runs, minlength=BUCKETS) for runs in letter_blocks(text)), np.zeros(BUCKETS, dtype=np.int64))


def score_text(text: str | None, weights: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of a text's letter runs and the sum of their weights by language."""
    n, score = 0, np.zeros(weights.shape[1])
    for runs in letter_blocks(text):
        n, score = n + len(runs), score + weights[runs].sum(axis=0)
    return n, score


def _fit_limits(chosen: DataFrame, languages: list[str], table: np.ndarray) -> np.ndarray:
    """Learn the lowest fit per size and language from documents, each judged by the counts of all others.

    The limit lies twice as far below the median as the lowest hundredth of the documents begins, so a few wrong labels
    do not move it. Short texts may fit as badly as short documents or as the starts of others.
    A text that equal chances for all buckets explain better fits no language.
    """
    shared = chosen.sparkSession.sparkContext.broadcast((table, table.sum(axis=0)))  # buckets x languages numbers
    column = {lang: i for i, lang in enumerate(languages)}
    any_short = -1

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = shared.value
        for part in slices(batches):
            found = []
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                i, own = column[lang], count_runs(text)
                buckets, starts = np.flatnonzero(own), [letter_runs(text[:n]) for n in STARTS if n < len(text)]
                for whole, runs, times in [(True, buckets, own[buckets]), *((False, runs, np.ones(len(runs))) for runs in starts)]:
                    if n := int(times.sum()):
                        size = int(np.searchsorted(SIZES, n, side="right"))
                        known = np.log(np.maximum(counts[runs, i] - own[runs], 1) / (totals[i] - own.sum()))
                        found.append((i, any_short if whole and size < len(SIZES) else size, float(times @ known) / n))
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*found) if found else [()] * 3, (pa.int32(), pa.int32(), pa.float64()))], names=["lang", "size", "fit"])

    fits = chosen.mapInArrow(fit, "lang int, size int, fit double").groupBy("lang", "size").agg(F.percentile_approx("fit", [0.01, 0.5]).alias("q"))
    learned = {(r.size, r.lang): 2 * r.q[0] - r.q[1] for r in fits.collect()}
    limits = np.full((len(SIZES) + 1, len(languages)), -np.log(BUCKETS))
    for i in range(len(languages)):
        for size in range(len(SIZES) + 1):
            low = [learned[k] for k in ((size, i), (any_short, i)) if k in learned and (k[0] == size or size < len(SIZES))]
            limits[size, i] = max(min(low, default=limits[max(size - 1, 0), i]), -np.log(BUCKETS))
    return limits


def train_language_model(labelled: DataFrame, limits: bool = True) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the rows where both are present; a ``doc_id`` only helps to choose among equal texts.

    Every language with letters in its texts is learned, however rare it is. An empty table gives a model without languages, which
    knows no text. ``limits`` are needed to drop unknown languages only and take a second pass over the chosen documents.
    """
    key = [F.col(c) for c in ("doc_id", "text") if c in labelled.columns]
    rows = labelled.select(
        F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"), F.pmod(F.xxhash64(*key), F.lit(_DRAWS)).alias("draw")
    ).dropna()
    found = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min("draw").alias("first")).collect()
    shares = {r.lang: r.n for r in found}
    total = sum(shares.values())
    # The first draw is always in, so that no language is left out by chance.
    last = [(r.lang, max(r.first, int(_DRAWS * min(1.0, TRAINING_DOCS / r.n)) - 1)) for r in found]
    last = labelled.sparkSession.createDataFrame(last, "lang string, last long")  # one row per language
    chosen = rows.join(F.broadcast(last), "lang").where("draw <= last").select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for part in slices(batches):
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                seen.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                seen[lang] += count_runs(text)
        for lang, n in seen.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), type=pa.string()), pa.array(used), pa.array(n[used])], names=["lang", "bucket", "n"])

    counted = chosen.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(counted["lang"]))
    table = np.ones((BUCKETS, len(languages)))
    table[counted["bucket"].to_numpy(dtype=np.int64), np.searchsorted(languages, counted["lang"].to_numpy(dtype=str))] += counted["n"].to_numpy(dtype=np.int64)
    prior = np.log([shares[x] / total for x in languages])
    return LanguageModel(languages, np.log(table / table.sum(axis=0)) if languages else table, prior, _fit_limits(chosen, languages, table) if limits else None)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) for every row of ``docs``.

    Other columns than ``doc_id`` and ``text`` are ignored. A text that is null or has no letter is
    ``und`` with a score of 0, as is every text for a model without languages. Of equal scores the first language in
    the alphabet wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # buckets x languages numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, prior, _ = shared.value
        for part in slices(batches):
            found = []
            for text in part.column("text").to_pylist():
                n, score = score_text(text, weights)
                if not n or not languages:
                    found.append((UNKNOWN, 0.0))
                    continue
                score = score + prior
                best = int(score.argmax())
                found.append((languages[best], 1 / float(np.exp(score - score[best]).sum())))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([x for x, _ in found], type=pa.string()), pa.array([x for _, x in found], type=pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")


def drop_unknown_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with letters whose text fits its best language in ``model``; all columns stay.

    Every row is judged by its own text, whatever its ``doc_id``. A short text that could be in several known languages stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # buckets x languages numbers

    @F.arrow_udf("boolean")
    def fits(texts: pa.Array) -> pa.Array:
        languages, weights, prior, limits = shared.value
        found = []
        for text in texts:
            n, score = score_text(text.as_py(), weights)
            if not n or not languages:
                found.append(False)
                continue
            best = int((score + prior).argmax())
            found.append(bool(score[best] / n >= limits[np.searchsorted(SIZES, n, side="right"), best]))
        return pa.array(found, type=pa.bool_())

    return docs.where(fits(F.col("text").cast("string")))
