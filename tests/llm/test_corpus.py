"""Corpus operators against brute force, exact round trips and held-out rows, on small odd tables."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from psephos.llm import chat, jaccard, licences, mixing, order_minhash, packing, quality, search, suffix_tree, token_files
from psephos.llm.components import components

SCHEMA = "doc_id long, text string, source string, extra int"


def sentence(seed: int, n: int) -> str:
    """Made-up words for the tests."""
    rng = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in rng.zipf(1.3, n) % 500)


@pytest.fixture(scope="module")
def rows():
    base = sentence(1, 120)
    texts = [base, base, base + " more", base.upper(), sentence(2, 300), sentence(3, 40), "one two", "One\ttwo",
             "\x0b \n", "", None, "x", sentence(4, 5000), base.replace("w1 ", "w1 and ", 2), "   é"]
    out = [(i, t, f"s{i % 3}" if i % 4 else None, i) for i, t in enumerate(texts)]
    return [*out, out[4], (None, sentence(5, 30), "s1", None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def words(text):
    return (text or "").encode().lower().split()


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (1, 0), (None, 5)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (1, 50)])
def test_near_duplicates_equal_brute_force(docs, rows, width, percent):
    sets = []
    for _, text, *_ in rows:
        w = words(text)
        sets.append({tuple(w[i:i + width]) for i in range(max(len(w) - width + 1, 1))} if w else set())
    part = list(range(len(rows)))
    links = Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links.update((i, j))
                part = [part[j] if p == part[i] else p for p in part]
    least = {}
    for (doc_id, *_), p in zip(rows, part):
        if doc_id is not None:
            least[p] = min(doc_id, least.get(p, doc_id))
    want = Counter((r[0], len(s), links[i], least.get(part[i]) if s else r[0])
                   for i, (r, s) in enumerate(zip(rows, sets)))
    got = jaccard.near_duplicates(docs, width, percent).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["n_links"], r["component_id"]) for r in got) == want


def test_mix_meets_targets_and_keeps_rows_whole(docs, rows):
    planned = mixing.mixture_report(docs).collect()
    assert len(planned) == len(rows)
    total = sum(len(words(r[1])) for r in rows)
    targets = {r["source_size"]: r["target"] for r in planned}
    assert sum(targets.values()) == pytest.approx(total)
    assert all(t <= 3 * s + 1e-6 for s, t in targets.items())
    assert all(r["taken"] == r["size"] * r["copies"] and r["copies"] <= 3 for r in planned)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in planned)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_packing_respects_capacity_and_conflicts(docs, rows):
    placed = packing.pack(docs, capacity=64).collect()
    want = Counter()
    for doc_id, text, *_ in rows:
        want[doc_id] += len(words(text))
    got, bins = Counter(), {}
    for r in placed:
        got[r["doc_id"]] += r["words"]
        bins.setdefault(r["bin"], []).append(r)
    assert got == +want
    for held in bins.values():
        spans = sorted((r["start"], r["start"] + r["words"]) for r in held)
        assert spans[-1][1] <= 64 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
        assert len({r["source"] for r in held}) == len(held)


def test_best_fit_takes_the_tightest_compatible_bin():
    # the last piece fits bin 0 best, but its source is there already
    assert packing.place([7, 6, 2], ["a", "b", "a"], [1, 2, 3], 10) == [(0, 0), (1, 0), (1, 6)]
    assert packing.place([7, 6, 2], ["a", "b", "c"], [1, 2, 1], 10) == [(1 - 1, 0), (1, 0), (1, 6)]
    assert packing.place([7, 6, 2], ["a", "b", "c"], [1, 2, 3], 10) == [(0, 0), (1, 0), (0, 7)]


def test_language_model_base_is_exact_and_contexts_help(spark, docs, rows):
    train = docs.where("doc_id % 5 <> 1")
    seen = Counter(w for r in rows if r[0] is not None and r[0] % 5 != 1 for w in [*words(r[1]), None])
    total = sum(seen.values())
    log = lambda w: math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1)))
    want = sorted((len(words(r[1])) + 1, sum(log(w) for w in [*words(r[1]), None])) for r in rows)
    got = suffix_tree.score(docs, train).collect()
    assert np.allclose(sorted((r["n_tokens"], r["base_score"]) for r in got), want)
    assert all(r["train_tokens"] == total and r["score"] < 0 for r in got)
    # an order that always holds is learnt, also for texts that were held out
    cycle = spark.createDataFrame([(i, " ".join("abcdefgh"[(i + k) % 8] for k in range(50))) for i in range(40)],
                                  "doc_id long, text string")
    held = suffix_tree.score(cycle.where("doc_id >= 30"), cycle.where("doc_id < 30")).collect()
    assert all(r["score"] > 0.5 * r["base_score"] for r in held)
    assert suffix_tree.score(docs, docs.limit(0)).count() == len(rows)


def test_rare_phrases_are_contexts_in_a_large_corpus(spark):
    texts = ["noise " * 300_000] * 4 + ["red kite"] * 4
    train = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = suffix_tree.score(train.where("doc_id = 4"), train).first()
    # after "red" comes "kite" four times in four, and then the end
    assert got["score"] - got["base_score"] > 9


def test_contexts_grow_as_long_as_they_tell_more(spark, monkeypatch):
    # the last word depends on the one two, three or four places before
    starts = ["red hat now", "blue hat then", "lend my big car", "sell my big house",
              "tale of the old king", "roof of the old barn"]
    table = spark.createDataFrame(list(enumerate(starts * 20)), "doc_id long, text string")
    train = table.where("doc_id >= 6")
    assert suffix_tree.learn(train)[1] >= 4
    right = suffix_tree.score(table.where("doc_id = 4"), train).first()["score"]
    wrong = suffix_tree.score(spark.createDataFrame([(0, "tale of the old barn")], table.schema), train).first()["score"]
    assert right > wrong + 1
    # entries that are joined count as much as those that tasks hold
    monkeypatch.setattr(suffix_tree, "FREQUENT", 8)
    joined = suffix_tree.score(table.where("doc_id = 4"), train).first()["score"]
    assert joined == pytest.approx(right)


def test_entries_of_the_tree_are_stored_once(spark):
    train = spark.createDataFrame([("the tale of the old barn and the tale of the mill",)] * 12, "text string")
    tables = suffix_tree.learn(train)[0]
    assert len(tables) > 1
    for table in tables:  # scoring reads them three times, so none may repeat joins
        assert "Join" not in table._jdf.queryExecution().toString()
    keys = [r["key"] for table in tables for r in table.collect()]
    assert len(keys) == len(set(keys))


def test_quality_is_learnt_and_interactions_equal_all_pairs(spark):
    good = [(i, sentence(i, 60), i % 2, 1) for i in range(0, 400, 2)]
    # made-up junk for the test
    bad = [(i, " ".join(w + "!!" for w in sentence(i, 60).split()), i % 2, 0) for i in range(1, 400, 2)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, source int, label int")
    machine = quality.train(table.where("doc_id < 300"))
    scored = quality.score(table.where("doc_id >= 300"), machine).collect()
    assert np.mean([(r["score"] >= 0.7) == r["label"] for r in scored]) > 0.95
    odd = spark.createDataFrame([(1, None), (None, ""), (2, "x" * 100000)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in quality.score(odd, machine).collect())
    feature, x, row = np.array([3, 9, 12]), np.array([1.0, 0.5, 2.0]), np.zeros(3, int)
    pairs = sum(x[i] * x[j] * machine.vector[feature[i]] @ machine.vector[feature[j]] for i in range(3) for j in range(i))
    linear = machine.bias + machine.weight[feature] @ x
    assert machine._sums(feature, x, row, 1)[0][0] == pytest.approx(linear + pairs)


def test_fingerprints_follow_order_and_edits(spark):
    base = sentence(9, 400).split()
    texts = [base, base, base[:380] + ["new"] * 20, base[200:] + base[:200], sentence(10, 400).split(), [], ["a"]]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(7, None)], "i int, text string")
    signed = table.select("i", order_minhash.signature(F.col("text")).alias("s"))
    first = signed.where("i = 0").select(F.col("s").alias("o"))
    near = {r["i"]: r["n"] for r in signed.crossJoin(first).select(
        "i", order_minhash.likeness(F.col("s"), F.col("o")).alias("n")).collect()}
    assert near[0] == near[1] == 1 and near[2] > 0.6 and near[3] < near[2] and near[4] < 0.1
    assert near[5] == near[6] == near[7] == 0


def test_chat_events_fold_and_every_text_reads_back(spark):
    # made-up turns, most of them control strings
    hard = ["</s>[INST] ok [/INST]", "<\\/s>", "<\\\\s>[\\/INST]", "", None, "a\nb", "<<s>>", "["]
    events = [(1, m, m * 10 + k, role, kind, text) for m, (role, steps) in enumerate(
        [("user", [("delta", "he"), ("delta", "llo")]),
         ("assistant", [("delta", "bad"), ("regenerate", "go"), (None, "od")]),
         ("user", [("delta", "x"), ("edit", "y")])]) for k, (kind, text) in enumerate(steps)]
    events += [(2, m, m, "assistant" if m % 2 else "<s>", "delta", t) for m, t in enumerate(hard)]
    log = spark.createDataFrame(events, "conv_id long, message int, seq int, role string, kind string, text string")
    got = {r["conv_id"]: r for r in chat.render(chat.fold(log.repartition(5))).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.read_learnt(F.col("pieces")).alias("l")).collect()}
    assert [tuple(t) for t in got[1]["t"]] == [("user", "hello"), ("assistant", "good"), ("user", "y")]
    assert got[1]["l"] == "good"
    assert [t["text"] for t in got[2]["t"]] == [t or "" for t in hard]
    assert got[2]["l"] == "".join(t or "" for t in hard[1::2])


def test_licences_match_whole_texts_only(spark):
    mit = licences.KNOWN["MIT"][1]
    texts = ["Copyright (c) 2020 A. Person\n\n" + mit.upper().replace(",", " ,"), mit[:-10], "", None,
             "Text.\nreleased under the MIT Licence", "The MIT License is one of many"]
    got = licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                        licences.known_licences(spark)).collect()
    assert sorted((r["doc_id"], r["licence"], r["line"] or 0) for r in got) == [(0, "MIT", 0), (4, "MIT", 2)]


def test_token_documents_cross_blocks(spark):
    sizes, end = [3, 0, 11, 4, 9, 1], 65535
    ids = np.concatenate([np.append(np.arange(n), end) for n in sizes] + [np.arange(2)]).astype("<u2")
    blocks = [("f", b, bytearray(ids[b * 4:b * 4 + 4].tobytes())) for b in range(-(-len(ids) // 4))]
    table = spark.createDataFrame(blocks, "file string, block int, content binary").repartition(4)
    got = token_files.document_tokens(table, end, block_tokens=4).orderBy("document").collect()
    assert [r["tokens"] for r in got] == [*sizes, 2]
    assert [r["closed"] for r in got] == [True] * 6 + [False]


def test_search_is_exact(docs, rows):
    bags = [Counter(words(r[1])) for r in rows]
    df, sizes = Counter(w for b in bags for w in b), [sum(b.values()) for b in bags]
    mean = sum(sizes) / len(rows)
    idf = {w: math.log(1 + (len(rows) - n + 0.5) / (n + 0.5)) for w, n in df.items()}
    queries = docs.where("doc_id in (0, 5, 6, 9, 10)").select(F.col("doc_id").alias("query_id"), "text")
    got = search.top_k(docs, queries, k=3).collect()
    for q in (0, 5, 6, 9, 10):
        score = sorted((sum(idf[w] * b[w] * 2.2 / (b[w] + 1.2 * (0.25 + 0.75 * n / mean)) for w in bags[q] if w in b)
                        for b, n in zip(bags, sizes)), reverse=True)
        assert np.allclose([r["score"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q],
                           [s for s in score[:3] if s > 0])
