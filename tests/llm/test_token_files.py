"""Token files and packing against the tokenizers library called on whole texts."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from settlekit.llm import encode
from settlekit.llm.encode import TextEncoder, text_encoder
from settlekit.llm.packing import pack_documents, plan_sequences
from settlekit.llm.token_files import cut_by_size, describe_token_files, read_documents, write_token_files
from settlekit.session import work_dir


def whole(path, texts, end):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], dtype="<u4") for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_whole_texts(tokenizers, name):
    path = f"{tokenizers}/{name}"
    encoder = text_encoder(path, 2)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from(" \n\t\u00a0\u2003\x1c'strean.,1²ßΣς\u0301é中🙂<|>"), max_size=40))
    def same(text):
        assert np.frombuffer(encoder.encode([text])[0], dtype=encoder.dtype).tolist() == whole(path, [text], 2)[0].tolist()

    same()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_are_encoded_in_one_call(tokenizers, name, monkeypatch):
    encoder, words = TextEncoder(f"{tokenizers}/{name}", 2), ["strange", "a", "Ärger", "ÎLE", "unbelievablywordy", "ß", "s"]
    alone = encoder._encode([" " + word for word in words])
    monkeypatch.setattr(encoder, "_encode", None)
    assert encoder._encode_words(words) == alone


def test_known_words_are_not_encoded_again_in_another_case(tokenizers, monkeypatch):
    encoder, new = TextEncoder(f"{tokenizers}/word_bpe_49k.json", 1), []
    once, encode_words = encoder.encode(["a strange, Été word"]), encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda words: new.extend(words) or encode_words(words))
    assert encoder.encode(["A STRANGE, été Word"]) == once
    assert new == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_are_whole_across_parts_and_new_stores(tokenizers, rows, name, monkeypatch):
    monkeypatch.setattr(encode, "JOINED_PIECES", 7)
    monkeypatch.setattr(encode, "KEPT_PIECES", 5)
    path, texts = f"{tokenizers}/{name}", [r[1] for r in rows if len(r[1] or "") < 10_000]
    encoder = TextEncoder(path, 2)
    assert [np.frombuffer(x, dtype=encoder.dtype).tolist() for x in encoder.encode(texts)] == [x.tolist() for x in whole(path, texts, 2)]


def test_files_hold_every_document(spark, docs, no_docs, rows, tokenizers):
    path, folder = f"{tokenizers}/word_bpe_49k.json", work_dir(spark, "test-tokens")
    write_token_files(docs, folder, path, end_id=1)
    got = sorted(describe_token_files(spark, folder).collect(), key=lambda r: r.start)
    ids = whole(path, [r[1] for r in rows], 1)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter((r[0], len(x), zlib.crc32(x.tobytes())) for r, x in zip(rows, ids))
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    order = [r.doc_id for r in got if r.doc_id is not None]
    assert order == sorted(order) and got[0].doc_id is None
    one = read_documents(spark, folder, [4997]).collect()
    assert [r.ids for r in one] == [ids[1].tolist()]
    write_token_files(no_docs, folder + "-none", path, end_id=1)
    assert describe_token_files(spark, folder + "-none").count() == 0


def test_blocks_end_by_size():
    texts = ["a" * n if n is not None else None for n in (3, 4, 25, None, 0, 9, 1, 1)]
    docs = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    pieces = [p.column("text").to_pylist() for p in cut_by_size(docs, 10)]
    assert sum(pieces, []) == texts and [len(p) for p in pieces] == [2, 3, 3]
    assert list(cut_by_size(docs.slice(0, 0), 10))[0].num_rows == 0


def test_packing_places_every_token(docs, no_docs, rows, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    got = pack_documents(docs, path, 2, 64).collect()
    cut = Counter()
    for (doc_id, *_), ids in zip(rows, whole(path, [r[1] for r in rows], 2)):
        edges = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        cut.update((doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(edges, edges[1:])))
    assert Counter(tuple(r)[:5] for r in got) == cut
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= 1.03 * sum(r.length for r in got) / 64 + 1
    assert pack_documents(no_docs, path, 2, 64).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 30)))
def test_plan_has_one_place_for_each_piece(counts):
    plan, used = plan_sequences(counts, 40).tolist(), defaultdict(list)
    for length, n in counts.items():
        rows = [r for r in plan if r[0] == length]
        for row, after in zip(rows, [*(r[1] for r in rows[1:]), n]):
            for k in range(after - row[1]):
                used[row[2] + k].append((row[3], length))
    assert sum(map(len, used.values())) == sum(counts.values())
    for places in used.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 40
