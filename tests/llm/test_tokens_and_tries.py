"""Piece encoding, tokenizer alignment and conversation prefixes against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmill.llm import alignment, pieces, prefix_trie
from starmill.llm.prefix_trie import DoubleArray, prefix_nodes

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LETTERS = "  \n\tabcdeéthinon▁.,;:!?\"()<>=-'0123日本語😀ñ²\x00\r "


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random characters, runs of spaces, random pieces, names of special tokens, null and empty."""
    rng = random.Random(3)
    names = sorted(pieces.encoder(MODEL).ids)
    rows = ["".join(rng.choice(LETTERS) for _ in range(rng.randrange(60))) for _ in range(1500)]
    rows += [" " * i + word + " " * j for i in range(20) for j in range(0, 40, 7) for word in ("", "the", "x")]
    rows += ["".join(rng.choice(names) for _ in range(12)).replace("▁", " ") for _ in range(1500)]
    return rows + [None, "", "</s> <0x0A> <|endoftext|>", "the " * 20_000, "ab" * 20_000, "twice", "twice"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators also use."""
    rows = [(i if i else None, text, "x", 5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_a int").repartition(3)


def test_pieces_are_those_of_the_library(docs, texts):
    model = pieces.encoder(MODEL).model
    found = {row.doc_id: row for row in pieces.decode(pieces.encode(docs, MODEL), MODEL).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = model.encode(text or "")
        assert list(found[i or None].token_ids) == ids
        assert found[i or None].decoded == model.decode(ids)


def test_no_rows_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.decode(pieces.encode(none, MODEL), MODEL).count() == 0
    assert alignment.score_links(alignment.align(none, TOKENIZER, MODEL), "doc_id").count() == 0
    assert prefix_nodes(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def plain_alignment(text, tokenizer, model):
    """Groups of one text, cut by comparing the ends of all tokens."""
    letters = alignment.byte_letters()
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
    b = model.encode(text or "")
    name = lambda i: model.id_to_piece(i)
    raw_a = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
    raw_b = [bytes([int(name(i)[3:5], 16)]) if model.is_byte(i) else name(i).replace("▁", " ").encode() for i in b]
    if not text or b"".join(raw_a) != (" " + text).encode() or b"".join(raw_b) != (" " + text).encode():
        return [], [], []
    ends_a, ends_b = (np.cumsum([len(part) for part in raw]).tolist() for raw in (raw_a, raw_b))
    groups, low = [], 0
    for end in sorted({*ends_a} & {*ends_b}):
        groups.append(([i for i, e in zip(a, ends_a) if low < e <= end], [i for i, e in zip(b, ends_b) if low < e <= end]))
        low = end
    return a, b, groups


def test_alignment_equals_a_plain_version(spark, docs, texts):
    tokenizer, model = Tokenizer.from_file(TOKENIZER), pieces.encoder(MODEL).model
    tokenizer.encode_special_tokens = True
    short = docs.where("text is null or length(text) < 10000")
    aligned = alignment.align(short, TOKENIZER, MODEL)
    found = {row.doc_id: row for row in alignment.score_links(aligned, *aligned.columns).collect()}
    plain = {i or None: plain_alignment(text, tokenizer, model) for i, text in enumerate(texts) if len(text or "") < 10000}
    assert found.keys() == plain.keys()
    counts = defaultdict(int)
    for _, _, groups in plain.values():
        for a, b in groups:
            counts[a[-1], b[-1]] += 1
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for i, (a, b, groups) in plain.items():
        row, links = found[i], [(a[-1], b[-1]) for a, b in groups]
        assert (row.n_a, row.n_b, row.n_groups) == (len(a), len(b), len(groups))
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert np.frombuffer(row.links, "<i8").tolist() == [a << 32 | b for a, b in links]
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links)


def test_overlaps_are_all_pairs_that_share_bytes():
    rng = random.Random(4)
    sides = []
    for _ in range(2):
        ends = np.array(sorted({*rng.sample(range(1, 400), 90), 150, 400}))
        starts = np.r_[0, ends[:-1]]
        sides.append(alignment.Tokens(np.arange(len(ends)), (starts >= 150).astype(int), starts, ends))
    a, b = sides
    expected = {(i, j) for i in a.id for j in b.id if a.start[i] < b.end[j] and b.start[j] < a.end[i]}
    found = list(zip(*alignment.overlaps(a, b)))
    assert len(found) == len(expected) and set(found) == expected


def test_double_array_leads_along_every_key_and_nowhere_else():
    rng = random.Random(6)
    keys = sorted([rng.randrange(50) for _ in range(rng.randrange(1, 6))] for _ in range(400))
    trie = DoubleArray(keys)
    prefixes = {tuple(key[:size]) for key in keys for size in range(len(key) + 1)}
    states = {(): 0}
    for prefix in sorted(prefixes, key=len):
        for turn in range(50):
            to = trie.base[states[prefix]] + turn
            leads = 0 < to < len(trie.check) and trie.check[to] == states[prefix]
            assert leads == (prefix + (turn,) in prefixes)
            if leads:
                states[prefix + (turn,)] = to
    assert len(set(states.values())) == len(prefixes)


def plain_nodes(conversations):
    """All nodes by comparing whole beginnings of the conversations."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for size in range(len(turns) + 1):
            members[turns[:size]].append(conv)
            if size:
                children[turns[: size - 1]].add(turns[:size])
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = ",".join(str(conv) for conv in sorted(convs) if len(conversations[conv]) == len(node))
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
            sum(not children[other] for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("shard_members", [1, 4, 20_000])
def test_prefix_nodes_equal_a_plain_version(spark, monkeypatch, shard_members):
    """Invented chats with shared openings, copies, repeated turns, nulls and a long one."""
    monkeypatch.setattr(prefix_trie, "BLOCK_IDS", 7)
    rng = random.Random(8)
    chats = {conv: [(rng.choice(["user", "bot", None]), rng.choice(["hi", "yes", "", None])) for _ in range(rng.randrange(5))] for conv in range(-5, 60)}
    chats |= {conv: [("system", "be kind"), ("user", "hello")] for conv in range(100, 130)}
    chats[200] = [("user", "again")] * 300
    rows = [(conv, turn or None, role, text, "x") for conv, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(conv,) for conv in [*chats, 7]], "conv_id long")
    found = [tuple(row) for row in prefix_nodes(turns, ids, shard_members).collect()]
    expected = plain_nodes({conv: tuple((role or "", text or "") for role, text in turns) for conv, turns in chats.items()})
    assert len(found) == len(expected) and set(found) == expected
