"""Text-preparation operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmill.llm import bpe, credentials, decontamination, jaccard_join, near_lines, quality, repeats, site_style, token_files, url_filter

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sentence(rng, words=60):
    return " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa", "theta"]) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Near and exact copies, repeated rows and ids, null, empty and odd texts."""
    rng = random.Random(5)
    rows = []
    for number in range(12):
        base = sentence(rng).split()
        rows.append(" ".join(base))
        for changes in (1, 2, 9):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy) + ("\n" + rows[0][:450] if number % 3 == 0 else ""))
    rows += [rows[0], rows[0], None, "", " \n\t ", "one two", "one two", "Ünï\u00a0cödé  ’s\r\n\n\n x", "ab" * 700]
    return [(number if number != 20 else None, text) for number, text in enumerate(rows)] + [(3, rows[3]), (3, "same id, other text")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, n_words string").repartition(3)


def test_bpe_round_trip(docs, texts):
    rows = bpe.decode(bpe.encode(docs, RANKS), RANKS).collect()
    key = lambda pair: (str(pair[0]), pair[1])
    assert sorted(((r.doc_id, bytes(r.decoded)) for r in rows), key=key) == sorted(((i, (t or "").encode()) for i, t in texts), key=key)


def test_bpe_pieces_do_not_change_ids(monkeypatch):
    text = "It's 12,5 km — “quoted” words\n\n  and   more.\n" * 900
    encoding = bpe.load(RANKS)
    monkeypatch.setattr(bpe, "PIECE_CHARS", 50)
    assert bpe.encode_text(encoding, text) == encoding.encode_ordinary(text)
    long_space = "a" + " " * 30_000 + "b" + "\n" * 25_000
    assert bpe.encode_text(encoding, long_space) == encoding.encode_ordinary(long_space)


def test_guess_cost_tells_secrets_from_words(spark):
    words = credentials.word_costs(RANKS)
    # Invented values.
    assert credentials.guess_bits("x9$Kq2!vLm7#Tz", words) > credentials.GUESS_BITS
    for easy in ("passwordpassword", "qwertyuiop", "aaaaaaaaaaaaaaaa", "summer2019-05-17", "placeholder"):
        assert credentials.guess_bits(easy, words) < credentials.GUESS_BITS
    rows = [(1, "é password = abc12345 and pwd: x9$Kq2!vLm7#Tz; pwd: placeholder"), (2, None)]
    found = credentials.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), RANKS).orderBy("doc_id").collect()
    assert (found[0].n_assign, found[0].format_spans, found[0].spans) == (1, "assign:2:21", "assign:2:21,guess:31:45")
    assert (found[1].n_assign, found[1].spans) == (0, "")


def test_placeholders_are_no_secrets():
    # Invented values.
    words = credentials.word_costs(RANKS)
    placeholders = ["your_password_here", "changemechangeme", "https://example.com/reset", "x9$" * 6, "your-api-key-here", "replace_me_please",
                    "<insert-token-here>", "abc123abc123abc123", "****************", "", "_", "https://example.com"]
    secrets = ["hT7$wq9LmZ", "correct-horse-battery-staple", "https://user:x9$Kq2!vLm7@example.com/", "https://example.com/T0G7XQ2K9fK2mQ7s", "my-K9v$2xQz8w"]
    assert [value for value in placeholders if credentials.guess_bits(value, words) >= credentials.GUESS_BITS] == []
    assert [value for value in secrets if credentials.guess_bits(value, words) < credentials.GUESS_BITS] == []


def test_secret_with_a_plain_start_is_found_as_a_whole(spark):
    # An invented value.
    rows = [(1, "password: Summer!x9$Kq2vLm7#Tz and more")]
    found = credentials.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), RANKS).first()
    assert (found.format_spans, found.spans) == ("assign:0:16", "assign:0:16,guess:10:30")


def test_contained_items(spark, docs, texts):
    rng = random.Random(9)
    item = sentence(rng, 30) + ". " + sentence(rng, 12) + "."
    more = spark.createDataFrame([(100, "Before it. " + item.upper() + " After."), (101, item[:120]), (102, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (None, "yet another item that no text has")], "item_id long, text string")
    found = decontamination.find_contained(more.unionByName(docs.drop("n_words")), items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(100, 7)]
    kept = decontamination.drop_contaminated(more, items)
    assert sorted(r.doc_id for r in kept.collect()) == [101, 102]
    assert decontamination.find_contained(more, items.limit(0)).count() == 0


@pytest.mark.parametrize("most_bits", [url_filter.MOST_BITS, 40])
def test_url_rules_against_a_plain_lookup(spark, monkeypatch, most_bits):
    monkeypatch.setattr(url_filter, "MOST_BITS", most_bits)
    rules = {"com/": "allow", "a.com/en/": "block", "www.a.com/en/": "allow", "net/x/": "block"}
    urls = [f"http{s}://{host}{path}" for s in ("", "s") for host in ("a.com", "WWW.A.com", "b.a.com", "xa.com", "q.net", "com") for path in ("", "/", "/en/1", "/en", "/x/?q", "#/en/", "?/x/")]
    urls += [None, "", "no scheme", "x://", "http://b.com/://a.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge_urls(pages, spark.createDataFrame(list(rules.items()), "rule string, verdict string")).collect()
    for row in rows:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, rules.get(rule, "allow"))
    assert len(rows) == len(urls)


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path), TOKENIZER, 2)
    rows = token_files.read_token_files(spark, str(tmp_path), files).orderBy("start").collect()
    tokenizer = token_files.ChunkEncoder(TOKENIZER).tokenizer
    sizes = sorted(len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for _, text in texts)
    assert sorted(r.n_tokens for r in rows) == sizes
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert ids == sorted(ids) and [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]


def test_token_file_reads_one_document_and_finds_damage():
    out = io.BytesIO()
    token_files.write_file(out, [(5, b"aaaa"), (None, b""), (7, b"bbbbcccc")])
    assert token_files.TokenFile(pa.BufferReader(out.getvalue())).read(7) == [b"bbbbcccc"]
    damaged = bytearray(out.getvalue())
    damaged[10] ^= 1
    with pytest.raises(Exception):
        token_files.TokenFile(pa.BufferReader(bytes(damaged))).read(5)


def test_main_text(spark):
    # Invented pages of one site; the teaser has no telling name, but never changes.
    page = "<html><body><nav>Menu</nav><div class='top'>Our motto</div><div class='c'><p>Text&nbsp;{0} &amp; more<p>Second   {0}</div><script>'<p>'</script><div class='ad-box'>Buy</div></body>"
    rows = [(n, "https://s.example/x", page.format(n)) for n in range(8)]
    rows += [(8, None, None), (9, "https://t.example/", "<article><h1>T</h1><p>a <b>b</b>c<div class=comments>no</div><p>last &lt;"), (10, "u", "cut <p off")]
    found = {r.page_id: r.text for r in site_style.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Text 3 & more\nSecond 3"
    assert (found[8], found[9], found[10]) == ("", "T\na bc\nlast <", "cut")


def test_copies_of_a_page_are_not_its_template(spark):
    # Invented pages of two sites: one mostly copies, one with a few pages of its own below a notice.
    page = "<body><div class='top'>Our motto</div><div class='content'><p>{}</p></div>"
    rows = [(n, "https://s.example/x", page.format("Copied story" if n < 90 else f"Story {n}")) for n in range(100)]
    rows += [(n, "https://t.example/x", page.format("Moved</p><p>Ask us" if n < 198 else f"Story {n}") + f"<p>{n}") for n in range(100, 200)]
    found = {r.page_id: r.text for r in site_style.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (found[3], found[95]) == ("Copied story", "Story 95")
    assert (found[103], found[199]) == ("103", "Story 199\n199")


def test_layout_words_do_not_drop_a_page():
    # Invented pages.
    text = "The whole story of the day. " * 9
    inner = f"<p>{text}</p><div class='comments'><article class='comment'>Nice!</article></div>"
    for page in (
        f"<html class='no-overlay'><body class='has-sidebar'>{inner}",
        f"<main class='content no-sidebar'>{inner}</main>",
        f"<article class='post comment-open'>{inner}</article>",
        f"<div class='page has-sidebar'><div class='sidebar'>Links</div><div class='content no-sidebar'>{inner}</div></div>",
        f"<p>Other text that is long enough {text}</p><div class='with-sidebar'><main>{inner}</main></div>",
    ):
        assert site_style.main_text(page, set()) == text.strip()


def test_sections_of_an_article_stay_unless_their_name_says_otherwise():
    # Invented page.
    kept = "".join(f"<section class='{name}'><p>About {name}</p></section>" for name in ("related-work", "social-history", "search-results"))
    gone = "".join(f"<div class='{name}'>Not part of it</div>" for name in ("related-posts", "ad", "share-buttons", "comment-list x", "ad-2"))
    page = f"<body><div class='social-history'>Outside</div><article>{gone}{kept}</article>"
    assert site_style.main_text(page, set()) == "About related-work\nAbout social-history\nAbout search-results"


def test_deeply_nested_pages_take_little_memory():
    page = "<div class='a'>" * 20_000 + "Deep" + "</p></span>" * 20_000 + "</div>" * 20_000 + "Top"
    tracemalloc.start()
    try:
        assert site_style.main_text(page, set()) == "Deep\nTop"
        assert tracemalloc.get_traced_memory()[1] < 50 << 20
    finally:
        tracemalloc.stop()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_similar_texts_against_all_pairs(docs, texts):
    sets = []
    for _, text in texts:
        words = words_of(text)
        sets.append({tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((texts[i][0] for i, h in enumerate(group) if h == g and texts[i][0] is not None), default=None) for g in group}
    expected = sorted(((i, len(s), least[g]) for (i, _), s, g in zip(texts, sets, group)), key=str)
    rows = jaccard_join.link(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, rows), key=str) == expected


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_lines_against_all_pairs(spark):
    rng = random.Random(2)
    lines = ["".join(rng.choices("abcde ", k=rng.randrange(28, 60))) for _ in range(30)]
    rows = []
    for number in range(60):
        line = list(rng.choice(lines))
        for _ in range(rng.randrange(4)):
            line[rng.randrange(len(line))] = rng.choice(["", "x", "yz"])
        rows.append((number, "".join(line) + "\nshort\n" + rng.choice(["a short line\n", " two  words \n", "", "\n"]) + rng.choice(lines)))
    seen, short, expected = [], set(), {}
    for number, text in rows:
        kept = []
        for line in text.split("\n"):
            if len(line) < near_lines.LEAST_BYTES:
                if len(line.split()) < 3 or line not in short:
                    kept.append(line)
                short.add(line)
                continue
            if all(distance(line, other) > near_lines.EDITS for other in seen):
                kept.append(line)
            seen.append(line)
        expected[number] = "\n".join(kept)
    docs = spark.createDataFrame([*rows, (99, None), (98, "")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in near_lines.drop_repeated_lines(docs).collect()}
    assert found == expected | {99: None, 98: ""}


def test_texts_made_of_earlier_lines_lose_them(spark):
    rng = random.Random(4)
    a, b, c, own = (sentence(rng, 8) for _ in range(4))
    rows = [(1, f"{a}\n{b}", 0), (2, c, 0), (3, f"{a}\n{c}\n{own}\n{b}", 0), (4, f"{c}\n\n{a}", 0), (5, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert found == {1: (rows[0][1], len(rows[0][1])), 2: (c, len(c)), 3: (own, len(own)), 5: ("", 0)}


def test_repeated_bytes_against_all_strings(docs, texts):
    raw = [(text or "").encode() for _, text in texts]
    count = {}
    for text in raw:
        for start in range(len(text) - 399):
            count[text[start : start + 400]] = count.get(text[start : start + 400], 0) + 1
    expected = []
    for (number, _), text in zip(texts, raw):
        gone = {p for s in range(len(text) - 399) if count[text[s : s + 400]] > 1 for p in range(s, s + 400)}
        expected.append((number, hashlib.sha256(bytes(b for p, b in enumerate(text) if p not in gone)).hexdigest()))
    found = repeats.drop_repeated_bytes(docs).select("doc_id", F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_a_passage_quoted_by_very_many_texts_is_not_indexed_as_one_group(spark, monkeypatch):
    rng = random.Random(5)
    letters = lambda size: "".join(rng.choices("abcdefgh", k=size))
    quote, largest = letters(150), []
    texts = [letters(300) + quote + letters(300) for _ in range(1500)]
    # Made-up texts: the last ones repeat 400 to 560 bytes around the quote, and one is a copy.
    for number, size in enumerate((249, 250, 251, 330, 410)):
        before = rng.randrange(size // 2, min(size, 300))
        shared = texts[number][300 - before : 450 + size - before]
        texts.append(letters(310 - before) + shared + letters(290 - size + before + 200))
    texts.append(texts[9])

    def spy(df, key, *rest, run=repeats.over_runs):
        largest.append(df.groupBy(key).count().agg(F.max("count")).first()[0])
        return run(df, key, *rest)

    monkeypatch.setattr(repeats, "over_runs", spy)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.kept.decode() for row in repeats.drop_repeated_bytes(docs).collect()}
    count = Counter(text[start : start + 400] for text in texts for start in range(len(text) - 399))
    for number, text in enumerate(texts):
        gone = {p for s in range(len(text) - 399) if count[text[s : s + 400]] > 1 for p in range(s, s + 400)}
        assert found[number] == "".join(c for p, c in enumerate(text) if p not in gone)
    assert sum(found[number] != text for number, text in enumerate(texts)) == 10 and max(largest) < 1000


def test_frequent_chunks_stay_known_when_memory_is_full():
    encoder = token_files.ChunkEncoder(TOKENIZER, limit=2)
    texts = ["often once", "often twice thrice", "often again"]
    for text in texts:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert b"".join(encoder.encode([text])) == np.array(ids, "<u4").tobytes()
    assert set(encoder.known) == {"often", " again"}


def test_words_are_encoded_once_whatever_follows():
    encoder = token_files.ChunkEncoder(TOKENIZER)
    list(encoder.encode(["one two, one two. canción; one", " two! canción"]))
    assert set(encoder.known) == {"one", " one", " two", " canción", *",.;!"}


def test_chunks_do_not_change_ids():
    rng = random.Random(9)
    # Made-up texts of white space, letters and signs that the split pattern treats differently.
    parts = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000azZéßɏɐªº²×µ'’”—.,!?|#$_09中\u0301😀", "'s", " the", "ción", "<|endoftext|>", " ", " "]
    texts = ["", *("".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(5000)), ""]
    encoder = token_files.ChunkEncoder(TOKENIZER)
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert list(encoder.encode(texts)) == [np.array(found.ids, "<u4").tobytes() for found in whole]


def test_only_surroundings_with_long_equal_bytes_are_indexed():
    rng = random.Random(8)
    noise = lambda size: bytes(rng.randrange(256) for _ in range(size))
    sentence = noise(repeats.ANCHOR)  # an anchor that unrelated texts share
    unrelated = [noise(360) + sentence + noise(360) for _ in range(20)]
    assert not repeats.may_match(np.full(20, 360), unrelated).any()
    for before in range(repeats.REACH + 1):  # bytes ahead of the anchor in a string of 400
        string = noise(before) + sentence + noise(repeats.REACH - before)
        parts = [string, noise(7) + string + noise(3), unrelated[0]]
        assert repeats.may_match(np.array([before, before + 7, 360]), parts).tolist() == [True, True, False]


def test_quality_measures_and_verdict(spark, docs, texts):
    for row, (_, text) in zip(quality.features(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)).collect(), texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {p for i, w in enumerate(windows) if windows.count(w) > 1 for p in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.where("text is null or text = ''").count() == 0
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_held_out_quality(spark, medium):
    judged = quality.judge_documents(spark.read.parquet(f"{medium}/documents.parquet"))
    both = judged.where(~F.col("base_failed")).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id")
    right = both.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97
