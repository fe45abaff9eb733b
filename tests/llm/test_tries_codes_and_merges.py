"""The conversation trie, vector codes and byte-pair merges against plain versions on small rows."""

import hashlib
import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from topiclake.llm import prefixtrie, vectorcodes
from topiclake.llm.bpe import Runs, decode_ids, encode_texts, load_tokenizer
from topiclake.llm.prefixtrie import conversation_trie, number_turns
from topiclake.llm.vectorcodes import compress_vectors

TURNS = "conv_id bigint, turn bigint, role string, text string, depth int"


@pytest.fixture(scope="module")
def model():
    return load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        if node:
            children[node[:-1]].append(node)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def test_trie_matches_a_plain_one(spark, monkeypatch):
    # Made-up chats: a long chain with short branches, equal conversations, equal and missing turn numbers.
    monkeypatch.setattr(prefixtrie, "CHUNK", 7)
    draw = random.Random(5)
    chats = {1: [("user", f"turn {i}") for i in range(90)]}
    for conv in range(2, 60):
        begin = chats[1][:draw.randrange(90)] if conv % 3 else []
        chats[conv] = begin + [(draw.choice(["user", ""]), draw.choice(["yes", "no  no", ""])) for _ in range(draw.randrange(3))]
    rows = [(c, t or None, role or None, text or None, 1) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "of no conversation", 1))
    draw.shuffle(rows)
    found = conversation_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in chats], "conv_id bigint"))
    assert sorted(map(tuple, found.collect())) == plain_trie(chats)


def test_turns_with_equal_numbers_have_a_fixed_order(spark):
    rows = [(1, 3, "b", "x", 0), (1, 3, "a", "y", 0), (1, None, "z", "z", 0), (1, 3, "a", "x", 0), (1, 3, "a", "x", 0)]
    for frame in (spark.createDataFrame(rows, TURNS), spark.createDataFrame(rows[::-1], TURNS)):
        found = sorted(map(tuple, number_turns(frame).collect()))
        assert found == [(1, 1, "z", "z"), (1, 2, "a", "x"), (1, 3, "a", "x"), (1, 4, "a", "y"), (1, 5, "b", "x")]


def test_no_conversations_have_no_trie(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).isEmpty()


def plain_codes(x, parts, entries, rounds):
    width = x.shape[1] // parts
    codes, errors = np.zeros((len(x), parts), int), np.zeros(len(x), int)
    for p in range(parts):
        part = x[:, p * width:(p + 1) * width]
        book = part[:entries].copy()
        for _ in range(rounds):
            which = ((part[:, None] - book[None]) ** 2).sum(2).argmin(1)
            for e in range(len(book)):
                if (which == e).any():
                    book[e] = part[which == e].sum(0) // (which == e).sum()
        away = ((part[:, None] - book[None]) ** 2).sum(2)
        codes[:, p], errors = away.argmin(1), errors + away.min(1)
    return codes.tolist(), errors.tolist()


def test_vector_codes_match_a_plain_fit(spark, monkeypatch):
    monkeypatch.setattr(vectorcodes, "BLOCK", 6)
    draw = np.random.default_rng(2)
    x = np.float32(np.concatenate([draw.standard_normal((120, 8)), np.tile(draw.standard_normal(8), (60, 1))]))
    odd = [(500, None), (501, [math.nan] + [0.0] * 7), (502, [None] + [0.0] * 7), (503, [math.inf] * 8)]
    frame = spark.createDataFrame([(i, v.tolist(), "kept", 9) for i, v in enumerate(x)] + [(*o, "odd", 9) for o in odd],
                                  "vec_id bigint, embedding array<float>, label string, row int").repartition(5)
    found, books = compress_vectors(frame, keep=["label"], parts=4, entries=5, rounds=4)
    rows = sorted(found.collect())
    codes, errors = plain_codes(np.floor(x.astype(float) * 4096).astype(int), 4, 5, 4)
    assert [r.vec_id for r in rows] == list(range(len(x))) and {r.label for r in rows} == {"kept"}
    assert [r.codes for r in rows] == codes and [r.error for r in rows] == errors
    assert [len(b) for b in books] == [5] * 4


def test_few_short_and_huge_vectors_have_codes(spark):
    rows = [(1, [1.0]), (1, [1.0]), (None, [3e38, 0.0, 1.0]), (2, [])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found, books = compress_vectors(frame, parts=2, entries=16)
    assert len(found.collect()) == 4 and [len(b) for b in books] == [4, 4]
    found, books = compress_vectors(frame.where("vec_id > 5"), parts=2)
    assert found.isEmpty() and books == [[], []]


@pytest.mark.parametrize("letters", ["a", "ab", "aeinth", "the1!é漢", "i'st<|endoftext|>"])
def test_joined_blocks_equal_the_whole_run(model, letters):
    from tokenizers import Tokenizer
    whole, draw = Tokenizer.from_str(model), random.Random(1)
    for block in (3, 16):
        runs = Runs(model, block)
        for _ in range(40):
            run = "".join(draw.choice(letters) for _ in range(draw.randrange(1, 400)))
            assert runs.encode(run) == whole.encode(run, add_special_tokens=False).ids


def test_texts_are_encoded_as_by_the_tokenizer(spark, model):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_str(model)
    texts = [None, "", " ", "It's  A\n\ttest", "é é 漢字 🙂  x", "x" * 50_000, "ab" * 9000 + " <|endoftext|>a", "same", "same"]
    docs = spark.createDataFrame([(i % 8, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, ids int")
    rows = decode_ids(encode_texts(docs, model).selectExpr("doc_id", "ids", "ids as kept"), model).collect()
    want = sorted((i % 8, whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts))
    assert sorted((r.doc_id, r.kept) for r in rows) == want
    assert all(r.text == whole.decode(r.kept, skip_special_tokens=False) for r in rows)
    assert encode_texts(docs.where("doc_id > 90"), model).isEmpty()
