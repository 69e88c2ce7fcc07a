"""Token ids of whole texts by a tokenizer file, with the ids of repeated words kept in memory.

The byte-pair tokenizers used here split a text into words before anything else,
and a single space between two other characters always starts a new word. So
a text is cut at such spaces, each distinct piece is encoded once, and the pieces' ids
are joined. The result equals encoding the text in one call; memory stays
small for very long texts.

Most pieces are a run of letters, or one with punctuation behind it. The two never share a token (but for an
apostrophe), so their ids are kept apart, and in one case if the tokenizer ignores case. A run of letters is one word
to the tokenizer, so it goes straight to the tokenizer's model.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words and other pieces whose ids are kept; when there are more, the store starts anew.
KEPT_PIECES = 500_000
#: Pieces that are looked up and joined at a time.
JOINED_PIECES = 1_000_000
_SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
_DOUBLE_SPACE = f"[{_SPACES}]{{2}}"
_WORD_START = re.compile(r"(?<=\S) (?=\S)")
_LETTERS = "".join(c for c in map(chr, range(256)) if re.match("[A-Za-zÀ-ÖØ-öø-ÿ]", c))
#: Latin letters, and what follows them from ASCII punctuation other than an apostrophe.
_LEADING_WORD = rf"(?s)^(?P<word>[{_LETTERS}]+)(?P<tail>[!-&(-/:-@\[-`{{-~].*)?$"


def _in_order(ids: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` holds runs of the given ``sizes``; the runs that ``order`` names, one behind the other, and their sizes."""
    found = sizes[order]
    shift = (np.cumsum(sizes) - sizes)[order] - (np.cumsum(found) - found)
    return ids[np.repeat(shift, found) + np.arange(found.sum())], found


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path`` and appends ``end_id`` to each."""

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # special strings inside a text are ordinary text
        #: Little-endian type that holds every id.
        self.dtype = np.dtype("<u2" if max(self._tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self._end = np.array([end_id], dtype=self.dtype).tobytes()
        #: Ids of words that follow a space, of what follows the leading word of a piece, and of all other pieces.
        self._words: dict[str, bytes] = {}
        self._tails: dict[str, bytes] = {}
        self._others: dict[str, bytes] = {}
        # How the tokenizer hands a word to its model: in which case, with which mark for the space, in which characters.
        normalizer, split = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._ignores_case = normalizer is not None and normalizer.normalize_str(_LETTERS) == _LETTERS.lower()
        self._model, self._space = self._tokenizer.model, split(" a")[0][0].removesuffix("a")
        self._characters = {ord(c): split(c)[0][0] for c in _LETTERS}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=self.dtype).tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of runs of letters, each after a space."""
        ids, ends = [], [0]
        for word in words:
            word = word.lower() if self._ignores_case else word
            word = word if word.isascii() else word.translate(self._characters)
            ids.extend([token.id for token in self._model.tokenize(self._space + word)])
            ends.append(len(ids))
        data, width = np.array(ids, dtype=self.dtype).tobytes(), self.dtype.itemsize
        return [data[a * width : b * width] for a, b in zip(ends, ends[1:])]

    def _look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``pieces``, each after a space, one behind the other, and how many each has."""
        if len(self._words) + len(self._tails) + len(self._others) > KEPT_PIECES:
            self._words, self._tails, self._others = {}, {}, {}
        pieces = pieces.dictionary_encode()
        parts = pc.extract_regex(pieces.dictionary, _LEADING_WORD)
        words, tails = pc.struct_field(parts, "word"), pc.struct_field(parts, "tail")
        columns = [
            (pc.utf8_lower(words) if self._ignores_case else words, self._words, self._encode_words),
            (tails, self._tails, self._encode),
            (pc.if_else(parts.is_null(), pieces.dictionary, None), self._others, lambda new: self._encode([" " + piece for piece in new])),
        ]
        known, order = [b""], []  # the first stands for a part that a piece lacks
        for column, store, encode in columns:
            column = column.dictionary_encode()
            values = column.dictionary.to_numpy(zero_copy_only=False).tolist()
            new = [value for value in values if value not in store]
            store.update(zip(new, encode(new)))
            order.append(pc.fill_null(pc.add(column.indices, len(known)), 0).to_numpy())
            known.extend(map(store.__getitem__, values))
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // self.dtype.itemsize
        ids, sizes = _in_order(np.frombuffer(b"".join(known), dtype=self.dtype), sizes, np.stack(order, axis=1).ravel())
        return _in_order(ids, sizes.reshape(-1, len(order)).sum(axis=1), pieces.indices.to_numpy())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Serialised ids of each text; a null text counts as empty."""
        first, later, spaced = [], [], []
        for text, is_spaced in zip(texts, pc.match_substring_regex(pa.array(texts, pa.string()), _DOUBLE_SPACE).to_pylist()):
            start, space, rest = (text or "").partition(" ")
            pieces = None
            if is_spaced:
                start, *pieces = _WORD_START.split(text)
            first.append(start)
            later.append(rest if space and not is_spaced else None)
            spaced.append(pieces)
        cut = pc.split_pattern(pa.array(later, pa.string()), " ")
        if any(spaced):
            cut = pc.coalesce(cut, pa.array(spaced, pa.list_(pa.string())))
        pieces = cut.flatten()
        found = [self._look_up(pieces.slice(start, JOINED_PIECES)) for start in range(0, len(pieces), JOINED_PIECES)]
        ids = b"".join(part.tobytes() for part, _ in found)
        ends = np.cumsum(np.concatenate([[0], *(sizes for _, sizes in found)]), dtype=np.int64) * self.dtype.itemsize
        edges = ends[np.cumsum([0, *pc.fill_null(pc.list_value_length(cut), 0).to_pylist()])].tolist()
        return [start + ids[a:b] + self._end for start, a, b in zip(self._encode(first), edges, edges[1:])]


@lru_cache(maxsize=4)
def text_encoder(path: str, end_id: int) -> TextEncoder:
    """The encoder of this Python process for a file and end id."""
    return TextEncoder(path, end_id)
