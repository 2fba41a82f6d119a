"""Exact round trips of token ids through packed words and files."""

from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from texts import documents, odd_texts
from tokenizers import Tokenizer

from tablewright.llm import token_files as T
from tablewright.session import fresh_dir, read_table

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=700))
def test_packed_words_round_trip(ids):
    words, steps = T.pack(np.array(ids, np.uint32))
    assert T.unpack(words, steps, len(ids)).tolist() == ids


def test_small_ids_take_little_room():
    assert len(T.pack(np.ones(1200, np.uint32))[0]) == 20


def expected(docs) -> dict[int, tuple]:
    tokenizer, start, out = Tokenizer.from_file(MODEL), 0, {}
    for r in sorted(docs.select("doc_id", "text").collect()):
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        out[r.doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return out


def found(df) -> dict[int, tuple]:
    return {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in df.collect()}


def test_odd_texts(spark):
    more = ["é ́e x́", "<|endoftext|> a<|startoftext|>b", "it's we'll '", "a\x1cb\x85c d e", "\0 \0\0 a\0", "\r\n\tx\n\n y"]
    docs = documents(spark, odd_texts() + more)
    with open(MODEL, encoding="utf-8") as file:
        model = file.read()
    for apart in (True, False):
        path = fresh_dir(spark, "token-files")
        T.write_token_file(docs, path, model, 1, words_apart=apart)
        assert found(T.read_token_file(spark, path)) == expected(docs)


def test_whole_table(spark, tables_odd):
    assert found(T.tokenize_documents(spark, tables_odd)) == expected(read_table(spark, tables_odd, "documents"))


def test_no_rows(spark):
    path = fresh_dir(spark, "token-files")
    with open(MODEL, encoding="utf-8") as file:
        T.write_token_file(documents(spark, ["x"]).where("doc_id < 0"), path, file.read(), 1)
    assert T.read_token_file(spark, path).collect() == []


def test_a_full_memo_keeps_what_is_used(monkeypatch):
    """Common words stay known, rare ones are learned again, and the ids are the tokenizer's either way."""
    monkeypatch.setattr(T.WordMemo, "LIMIT", 60)
    with open(MODEL, encoding="utf-8") as file:
        memo = T.WordMemo(file.read())
    for k in range(12):
        texts = [f"the and of rare{k}x{j} word{j % 4}" for j in range(30)] + ["", " \n\0 the"]
        ids, count = memo.encode(texts)
        assert ids.tolist() == [i for t in texts for i in memo.tokenizer.encode(t, add_special_tokens=False).ids]
        assert count.sum() == len(ids) and len(memo.numbers) <= 60 + 40
    memo.forget()
    assert {"the", "and", "of"} <= set(memo.numbers) and not any(w.startswith("rare0x") for w in memo.numbers)
