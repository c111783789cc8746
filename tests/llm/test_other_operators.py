"""Archives, neighbours, dialogues and the quality classifier, on small rows made up for these tests."""

import base64
import datetime as dt
import hashlib
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from martforge.llm import dialogues, neighbours, quality, web_archive
from martforge.llm.components import connected_components
from martforge.sources.tables import new_run_folder


def test_archives_round_trip_in_order_of_url_and_time(spark):
    time = dt.datetime(2024, 1, 1)
    html = ["<p>a</p>\r\n\r\nWARC/1.1\r\n", "<p>b</p>", None, "", "<p>b</p>", "é" * 50_000]
    urls = ["http://www.b.org/x", "https://a.org/?q=1", None, "http://[broken", "http://b.org/x", "http://b.org:81/"]
    rows = [(i, urls[i % 6], html[i % 6], time + dt.timedelta(hours=50 - i), "d") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, captured_at timestamp, digest string")
    folder = new_run_folder(spark, "archive-test")
    web_archive.write_archives(pages.repartition(5), folder)
    history = web_archive.capture_histories(web_archive.index_archives(spark, folder)).collect()
    assert [(r["url_key"], r["captured_at"]) for r in history] == sorted((r["url_key"], r["captured_at"]) for r in history)
    first = {}
    for i, _, text, _, _ in rows:
        first.setdefault(text or "", i)
    found = {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in history}
    for i, _, text, _, _ in rows:
        data, origin = (text or "").encode(), first[text or ""]
        kind = ("response", None) if origin == i else ("revisit", origin)
        assert found[i] == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *kind)
    web_archive.write_archives(pages.limit(0), folder + "-none")
    assert web_archive.index_archives(spark, folder + "-none").count() == 0


def test_loser_tree_merges_any_runs():
    generator = random.Random(3)
    for k in (1, 2, 3, 5, 8):
        runs = [sorted((generator.randint(0, 9),) for _ in range(generator.randint(0, 6))) for _ in range(k)]
        assert list(web_archive.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_neighbours_against_brute_force(spark):
    generator = np.random.default_rng(1)
    vectors = generator.normal(size=(1_500, 16)) * generator.uniform(0.5, 2, (1_500, 1))
    vectors[100:130] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(2_000, None), (2_001, [0.0] * 16), (2_002, [float("nan")] * 16), (2_003, [None] * 16), (2_004, [1.0, 2.0]), (None, rows[0][1]), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10, block_rows=400).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == set(range(0, 1_500, 20)), "a vector of its own length has no neighbours"
    hits = 0
    for query, own in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1_500), -scores.round(9)))[:10]
        hits += len(set(best) & {v for v, _ in own.values()})
        assert [own[r][1] for r in range(1, 11)] == sorted((s for _, s in own.values()), reverse=True)
        assert all(abs(scores[v] - s) < 1e-9 for v, s in own.values())
    assert hits >= 0.95 * 10 * len(found)
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_queries_visit_only_cells_that_can_hold_nearer_vectors(spark):
    generator = np.random.default_rng(4)
    centres = generator.normal(size=(40, 32))
    vectors = centres[np.arange(4_000) % 40] + generator.normal(scale=0.02, size=(4_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    boxes, queries = [], []
    tree = neighbours.CellTree.fit(vectors @ neighbours._directions(32)[1:], 5)
    places = vectors @ neighbours._directions(32)[1:]
    cells = tree.cells(places)
    assert np.bincount(cells).tolist() == [125] * 32
    for cell in range(32):
        boxes.append((32, cell, places[cells == cell].min(0), places[cells == cell].max(0)))
    for i in range(0, 4_000, 100):
        floor = float(np.sort(vectors[cells == cells[i]] @ vectors[i])[-20])
        queries.append((i, 32, places[i].tolist(), 1.0, floor, int(cells[i])))
    table = spark.createDataFrame(queries, "vec_id bigint, length int, place array<double>, square double, floor double, cell bigint")
    frame = pd.DataFrame(boxes, columns=["length", "cell", "low", "high"])
    visited = {r["vec_id"]: {r["cell"], *r["cells"]} for r in neighbours.open_cells(table, frame, 1.0, 0.98).collect()}
    assert np.mean([len(v) for v in visited.values()]) < 8
    best = {i: np.argsort(-(vectors @ vectors[i]))[:21] for i in visited}
    assert np.mean([cells[j] in visited[i] for i, own in best.items() for j in own]) > 0.97


def test_every_speaker_gets_a_rendering(spark):
    # The turns are made up for this test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, None, None), (1, 12, "ann", "Bye"), (2, 0, "system", "alone")]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id bigint, turn int, role string, text string, speaker string")
    rows = {(r["conv_id"], r["speaker"], r["part"]): r for r in dialogues.perspectives(table, turns_per_part=10).collect()}
    assert set(rows) == {(1, s, p) for s in ("ann", "bob") for p in (0, 1)}
    ann = rows[1, "ann", 0]
    assert ann["text"] == "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi < |end|><|end|>\n<|user bob|>\nHello<|end|>\n<|user unknown|>\n<|end|>\n"
    assert [ann["text"][s["start"] : s["end"]] for s in ann["learn"]] == ["Hi < |end|><|end|>\n"]
    assert rows[1, "bob", 1]["learn"] == [] and rows[1, "bob", 1]["n_turns"] == 1


def rendered(turns, speaker, part, size, context):
    """A part as plain Python builds it: text and what the speaker says in it."""
    of = lambda turn: turn // size
    told = sorted({of(n) for n, role, _ in turns if role == "system" and of(n) < part})
    carried = [t for t in turns if (t[1] == "system" and of(t[0]) in told[:1] + told[-1:]) or (of(t[0]) == part - 1 and t[0] >= part * size - context)]
    text, learned = "", []
    for turn in sorted(carried) + sorted(t for t in turns if of(t[0]) == part):
        number, role, said = turn
        text += "<|assistant|>\n" if role == speaker else "<|system|>\n" if role == "system" else f"<|user {role}|>\n"
        if role == speaker and of(number) == part:
            learned.append((len(text), len(text) + len(said) + 8))
        text += f"{said}<|end|>\n"
    return text, learned


def test_later_parts_open_with_instructions_and_context(spark):
    # The turns are made up for this test.
    generator = random.Random(7)
    talks = {c: [(n, generator.choice(["ann", "bob", "system"] if n % 9 == 0 else ["ann", "bob", "cy"]), f"said {n}") for n in range(60) if not 20 <= n < 30] for c in (1, 2)}
    talks[None] = [(0, "system", "told"), (1, "ann", "a"), (12, "ann", "b")]
    table = spark.createDataFrame([(c, *t) for c, own in talks.items() for t in own], "conv_id bigint, turn int, role string, text string")
    rows = dialogues.perspectives(table, turns_per_part=10, context_turns=3).collect()
    assert len(rows) == sum(len({r for _, r, _ in own if r != "system"}) * len({n // 10 for n, _, _ in own}) for own in talks.values())
    for row in rows:
        own = talks[row["conv_id"]]
        assert (row["text"], [tuple(s) for s in row["learn"]]) == rendered(own, row["speaker"], row["part"], 10, 3)
        assert row["n_turns"] == sum(n // 10 == row["part"] for n, _, _ in own)


def test_quality_scores_of_held_out_texts(spark):
    generator = random.Random(2)
    word = lambda: "".join(generator.choice("aeioustrnl") for _ in range(generator.randint(2, 9)))
    good = lambda: " ".join(word() for _ in range(generator.randint(20, 200))) + "."
    bad = lambda: generator.choice([lambda: " ".join([word()] * 80), lambda: " ".join(word() + "$$$" for _ in range(80))])()
    rows = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    labels = table.where("doc_id < 600").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(table, labels.unionByName(spark.createDataFrame([(None, 1), (3, None)], labels.schema)))
    held = table.where("doc_id >= 600").select("quality", quality.score("text", model).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.7) == r["quality"] for r in held]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text string").select(quality.score("text", model).alias("s")).collect()
    assert odd[0]["s"] == odd[1]["s"] and all(0 <= r["s"] <= 1 for r in odd)
    assert quality.fit(table, labels.limit(0)).scores(np.zeros((1, quality.N_STATISTICS))).tolist() == [0.5]


def test_components_of_long_and_wide_graphs(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 300)] + [(500, 499), (499, 500), (7, 7)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(100, 300), 100), 499: 499, 500: 499}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
