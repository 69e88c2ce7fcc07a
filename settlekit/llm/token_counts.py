"""Number of tokens of whole texts under a unigram vocabulary, without making the tokens.

A word starts at the beginning and at every space, which is written as ``▁``. The best split of a word has the highest
sum of piece scores. An automaton over the vocabulary names the pieces that end at each character, and
one pass carries the best score and its number of pieces. The rules for ties and unknown characters are those of the ``Unigram``
model of the tokenizers library:

- Of equal scores the split whose last piece is longest wins.
- A character that is no piece itself may stand alone, at the lowest score of the vocabulary less 10, and is written as its
  UTF-8 bytes, one token each.

Words repeat, so their counts are kept in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from settlekit.llm.tables import slices

KEPT_WORDS = 1_000_000
UNKNOWN_PENALTY = 10.0
SPACE = "▁"


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece file, without control, unknown, unused and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    skip = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not skip(i)]


class TokenCounter:
    """Counts tokens with a vocabulary of (piece, score)."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self._counts: dict[str, int] = {}

    def _count_word(self, word: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        if len(self._pieces):
            for end, piece in self._pieces.iter(word):  # longest first at each end
                ending[end].append(piece)
        best, count = [0.0], [0]
        for end, pieces in enumerate(ending):
            top, n, alone = float("-inf"), 0, True
            for length, score in pieces:
                start = end + 1 - length
                alone = alone and length > 1
                if best[start] + score > top:
                    top, n = best[start] + score, count[start] + 1
            if alone and best[end] + self._unknown > top:
                top, n = best[end] + self._unknown, count[end] + len(word[end].encode("utf-8", "surrogatepass"))
            best.append(top)
            count.append(n)
        return count[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; none for a null or empty one."""
        if not text:
            return 0
        if len(self._counts) > KEPT_WORDS:
            self._counts = {}
        words, known = text.split(" "), self._counts
        for word in {w for w in words if w not in known}:
            known[word] = self._count_word(SPACE + word)
        return sum(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(read_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``n_tokens`` for every row of ``docs`` (``doc_id`` long, ``text`` string).

    Other columns are ignored. Null and empty texts have no tokens. Null and repeated ids are allowed: every row is counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").to_pylist()
            columns = [[len(t or "") for t in texts], [_counter(vocabulary_path).count(t) for t in texts]]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, type=pa.int64()) for c in columns)], names=["doc_id", "n_chars", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_chars long, n_tokens long")
