"""Vocabulary alignment, URL rules and periodic runs against plain Python, on small rows made up for these tests."""

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from martforge.llm import periodic_runs, token_alignment, url_rules
from martforge.llm.tokenizer import tokenizer_file

SCHEMA = "doc_id bigint, text string, chunk string, a string, groups string"


# ---------------------------------------------------------------------------------------------
# Vocabulary alignment


def byte_spelling(tokenizer, number):
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return bytes(byte_of[c] for c in tokenizer.id_to_token(number))


def piece_spelling(pieces, number):
    name = pieces.id_to_piece(number)
    return bytes([int(name[3:5], 16)]) if pieces.is_byte(number) else name.replace("▁", " ").encode()


def ends(spellings):
    out, at = [], 0
    for s in spellings:
        at += len(s)
        out.append(at)
    return out


def aligned(texts):
    """Per text: ids of both sides, links and groups, found byte by byte."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for text in texts:
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        spelled = [byte_spelling(tokenizer, i) for i in a], [piece_spelling(pieces, i) for i in b]
        if not text or any(b"".join(s) != f" {text}".encode() for s in spelled):
            yield 0, 0, [], ""
            continue
        end_a, end_b = map(ends, spelled)
        common = sorted(set(end_a) & set(end_b))
        groups, links, before = [], [], 0
        for end in common:
            own = [[i for i, e in zip(ids, at) if before < e <= end] for ids, at in ((a, end_a), (b, end_b))]
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
            links.append((own[0][-1], own[1][-1]))
            before = end
        yield len(a), len(b), links, ";".join(groups)


def test_vocabularies_are_aligned_as_byte_by_byte(spark, monkeypatch):
    texts = [
        None, "", " ", "one", "Ünïcödé straße 北京 😀\n\n\tend ", "a <|endoftext|> b </s> <0x41>", "marked ▁ like this", "x" * 5_000,
        *(" ".join(random.Random(seed).choices(["token", "tokens", "it's", "mergers,", "12345", "(ab)", "  "], k=300)) for seed in range(6)),
    ]
    texts.append(texts[-1])
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 3_000)
    rows = [(i, t, "c", "a", "g") for i, t in enumerate(texts)] + [(None, "no id", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align_vocabularies(docs, *paths).collect()}
    expected = dict(zip([*range(len(texts)), None], aligned([*texts, "no id"])))
    counts = Counter(link for _, _, links, _ in expected.values() for link in links)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert expected[6][0] == 0, "the piece vocabulary spells this text differently"
    for doc_id, (n_a, n_b, links, groups) in expected.items():
        best = sum(counts[link] == highest[link[1]] for link in links)
        assert found[doc_id] == (n_a, n_b, len(links), best, sum(counts[link] for link in links), groups)
    assert token_alignment.align_vocabularies(docs.limit(0), *paths).count() == 0


# ---------------------------------------------------------------------------------------------
# URL rules


RULES = [("COM", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/", "block"), ("net", "/", "allow")]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, url_rules.RULE_SCHEMA)


def judged(pages, rules, links):
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_pages(pages, rules, links).collect()}


def test_longest_rule_decides_and_blocks_reach_aliases(spark, rules):
    blocked = "https://Example.COM/en/1?x#y"
    urls = [
        blocked, "http://www.example.com/en/2", "http://other.com/en/", "http://example.com", "http://notexample.com/en/3",
        None, "no address", "http://a.net/x", "http://a.org/1", "http://a.org/2", "http://a.org/3", "http://b.org", "://", "http://[odd/", "http://a.org/3",
    ]
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(urls)], "page_id bigint, url string, host string, rule string")
    pairs = [(urls[8], urls[9]), (urls[9], urls[10]), (urls[10], blocked), (urls[1], blocked), (None, blocked), (blocked, None), (urls[11], urls[2]), (blocked, blocked), ("http://c.org", urls[3])]
    found = judged(pages, rules, spark.createDataFrame(pairs, "url string, target string"))
    assert found == {
        0: ("example.com", "/en/1", "example.com/en/", "block"),
        1: ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        2: ("other.com", "/en/", "com/", "allow"),
        3: ("example.com", "", None, "allow"),
        4: ("notexample.com", "/en/3", "com/", "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("a.net", "/x", "net/", "allow"),
        **{i: ("a.org", f"/{i - 7}", None, "block") for i in (8, 9, 10)},
        11: ("b.org", "", None, "allow"),
        12: ("", "", None, "allow"),
        13: ("[odd", "/", None, "allow"),
        14: ("a.org", "/3", None, "block"),
    }


def test_judging_without_pages_rules_or_links(spark, rules):
    pages = spark.createDataFrame([(1, "http://example.com/en/")], "page_id bigint, url string")
    links = spark.createDataFrame([], "url string, target string")
    assert judged(pages.limit(0), rules, links) == {}
    assert judged(pages, rules.limit(0), links) == {1: ("example.com", "/en/", None, "allow")}


def test_links_that_pages_name_for_themselves(spark):
    # The pages are made up for this test.
    pages = [
        ("http://a.org/d/x?q", '<LINK href="/y" rel="canonical"><p>'),
        ("http://a.org/d/x?q", "<link rel=canonical href=z>"),
        ("http://a.org", """<meta http-equiv='refresh' content='0; URL=//b.org/'>"""),
        ("http://a.org", '<meta http-equiv="refresh" content="30; url=/later"><link rel="stylesheet" href="s">'),
        ("http://a.org", None), (None, '<link rel="canonical" href="/y">'), ("http://c.org", '<link rel="canonical" href="https://c.org/">'),
    ]
    found = url_rules.page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(map(tuple, found)) == [
        ("http://a.org", "http://b.org/"), ("http://a.org/d/x?q", "http://a.org/d/z"), ("http://a.org/d/x?q", "http://a.org/y"), ("http://c.org", "https://c.org/"),
    ]


# ---------------------------------------------------------------------------------------------
# Periodic runs


def all_runs(words):
    """Every lag and place, one by one."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        at = 0
        while at + lag < len(words):
            end = at
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end + lag - at >= max(12, 2 * lag) and end > at:
                found.setdefault((at, end + lag), lag)
            at = max(end, at + 1)
    return sorted(((a, b - a, lag) for (a, b), lag in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words(generator):
    kinds, words = generator.choice([1, 2, 3, 5, 30]), []
    for _ in range(generator.randint(0, 8)):
        passage = [b"w%d" % generator.randrange(kinds) for _ in range(generator.randint(1, 9))]
        words += (passage * generator.randint(1, 6))[: generator.randint(1, 40)]
    return words


def test_runs_equal_those_found_one_by_one():
    generator = random.Random(5)
    for _ in range(400):
        texts = [repetitive_words(generator) for _ in range(generator.randint(1, 5))]
        assert periodic_runs.find_runs(texts) == [all_runs(words) for words in texts]


def test_long_repetitive_texts_are_scanned_in_reasonable_time():
    generator = random.Random(6)
    passage = [b"w%d" % generator.randrange(200) for _ in range(4_000)]
    assert periodic_runs.find_runs([[b"again"] * 100_000]) == [[(0, 100_000, 1)]]
    assert periodic_runs.find_runs([[b"start"] + passage * 10]) == [[(1, 40_000, 4_000)]]


def test_runs_and_digests_of_documents(spark):
    texts = [None, "", " \n", "short text", "a b c " * 5 + "end", "x  " * 12, "x " * 11, "é\tß ß\n" * 9 + "é é"]
    rows = [(i, t, "c", "a", "g") for i, t in enumerate(texts)] + [(4, texts[4], "c", "a", "g"), (None, texts[4], None, None, None)]
    scanned = periodic_runs.periodic_runs(spark.createDataFrame(rows, SCHEMA), texts_at_once=3).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"]) for r in scanned) == sorted([*range(len(texts)), 4, -1])
    for row in scanned:
        words = (texts[4 if row["doc_id"] is None else row["doc_id"]] or "").encode().split()
        runs = all_runs(words)
        assert row["n_words"] == len(words) and [tuple(r) for r in row["runs"]] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in repeated)
    docs = spark.createDataFrame([(1, "a b c " * 5 + "x " * 15), (2, "none"), (3, None)], "doc_id bigint, text string")
    found = {r["doc_id"]: tuple(r)[1:] for r in periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1] == (2, 0, 15, 3, 5_000, sha("0,15,3\n15,15,1\n"), sha("a b c x"))
    assert found[2] == (0, None, None, None, None, sha(""), sha("none"))
    assert found[3] == (0, None, None, None, None, sha(""), sha(""))
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
