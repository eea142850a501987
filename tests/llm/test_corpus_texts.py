"""Language, quality, secrets, mixing, benchmark leaks and tool calls on small made-up rows."""

import json
import random
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_rows import made_up_words, near_copy
from pagevec.llm import benchmark_leaks, language, mixing, quality, secrets, tool_calls

ENGLISH = "the weather was fine and they went to the river with their friends that morning"
GERMAN = "das wetter war schön und sie gingen mit ihren freunden an diesem morgen zum fluss"


def test_language_of_texts(spark):
    train = spark.createDataFrame([(ENGLISH, "en"), (GERMAN, "de"), (None, "en"), ("text", None)], "text string, lang string")
    texts = {"they went with the others": "en", "sie gingen zum wetter": "de", "": "und", "12 34!": "und", None: "und",
             (ENGLISH + "\n") * 30_000: "en", "ωραία μέρα": "de"}  # No common n-gram: a tie, with score 0.
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = rows.select("text", language.language_of(language.learn_profiles(train)).alias("l")).collect()
    assert {r.text: r.l.lang for r in got} == texts
    assert all(0 <= r.l.score <= 1 for r in got) and {r.l.score for r in got if r.text == "ωραία μέρα"} == {0.0}
    untaught = language.learn_profiles(train.limit(0))
    assert rows.select(language.language_of(untaught)["lang"]).distinct().collect()[0][0] == "und"


def test_ngrams_are_counted_in_bounded_memory():
    texts = ["Ab, c", "", " ΟΔΟΣ  ab", "12"]
    words = [f"\1{w}\1" for w in ("ab", "c", "οδος", "ab")]
    spaced = "\1ab\1c\1οδος\1ab\1"
    expected = Counter([c for c in spaced if c != "\1"] + [spaced[i:i + 2] for i in range(len(spaced) - 1)]
                       + [w[i:i + 3] for w in words for i in range(len(w) - 2)])
    expected = {sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram))): n for gram, n in expected.items()}
    for piece in (1, 2, 3, 7, 100):
        grams, counts = language.count_ngrams(texts, piece)
        assert dict(zip(grams.tolist(), counts.tolist())) == expected
    many = [ENGLISH * 25] * 2000 + [ENGLISH * 50_000]
    tracemalloc.start()
    language.count_ngrams(many)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 << 20


def test_rare_languages_are_learned_from_all_their_texts(spark):
    rare = [(f"{GERMAN} {i}", "de") for i in range(3)]
    common = [(f"{ENGLISH} {i}", "en") for i in range(2000)]
    docs = spark.createDataFrame(rare + common, "text string, lang string")
    alone = language.learn_profiles(docs.where("lang = 'de'"))
    among = language.learn_profiles(docs, max_documents=10)
    assert {r.lang for r in among.select("lang").distinct().collect()} == {"de", "en"}
    assert set(among.where("lang = 'de'").collect()) == set(alone.collect())


def test_quality_rules_hold_out(spark):
    good = [(" ".join(made_up_words(80, i)).capitalize() + ".", 1) for i in range(120)]
    junk = [(" | ".join(made_up_words(40, i)), 0) for i in range(60)]
    rows = spark.createDataFrame(good + junk + [(None, None), ("", None)], "text string, label int").select(
        "label", quality.text_statistics().alias("s")).select("label", "s.*")
    learned = quality.fit_rules(rows.where("cast(distinct_word_share * 1e6 as long) % 3 > 0"))
    scored = rows.select("label", quality.rule_score(*learned).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.3) == bool(r.label) for r in scored if r.label is not None) >= 175
    assert quality.fit_rules(rows.where("label = 1"))[1] == [] == quality.fit_rules(rows.limit(0))[1]


def test_ledger_scans_each_blob_once_per_rules(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    # All credentials here are made up for the test.
    found = "é Password = 'abcdefgh' AKIAABCDEFGHIJKL " + "0f" * 16
    first = spark.createDataFrame([(1, found), (2, found), (3, "token: short"), (4, None)], "path long, text string")
    secrets.scan_unseen(first, ledger)
    assert spark.read.parquet(ledger).count() == 3
    second = spark.createDataFrame([(5, found), (6, "new"), (1, "token: short")], "path long, text string")
    secrets.scan_unseen(second, ledger)
    assert spark.read.parquet(ledger).count() == 4
    secrets.scan_unseen(second, ledger, rules="next")
    assert spark.read.parquet(ledger).count() == 7
    spans = {r.path: [tuple(s) for s in r.spans] for r in secrets.findings_by_path(first, ledger).collect()}
    assert spans == {1: (s := [("assign", 2, 22), ("access", 24, 40), ("hex", 41, 73)]), 2: s, 3: [], 4: []}


def test_texts_without_a_path_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    # All credentials here are made up for the test.
    files = spark.createDataFrame([(None, "token: abcdefgh"), (None, "x AKIAABCDEFGHIJKL"), (None, "both"), (1, "both")],
                                  "path long, text string")
    secrets.scan_unseen(files, ledger)
    assert spark.read.parquet(ledger).count() == 3
    got = secrets.findings_by_path(files, ledger).collect()
    assert sorted((r.path or 0, [tuple(s) for s in r.spans]) for r in got) == [
        (0, []), (0, [("access", 2, 18)]), (0, [("assign", 0, 15)]), (1, [])]


def test_mix_follows_targets(spark):
    rows = [(i, "a b c d", s) for s, n in (("a", 300), ("b", 3000), (None, 900)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("mix_rate", F.lit("own"))
    plan = mixing.source_rates(docs.select("source", F.lit(4).alias("size"))).collect()
    targets = {r.source: r.target for r in plan}
    # a is full at three times its 1,200 words; the rest is shared 2 to 1.
    assert targets == pytest.approx({"a": 3600, "b": 8800, None: 4400})
    taken = {r.source: 4 * r["count"] for r in mixing.mix_sources(docs).groupBy("source").count().collect()}
    assert taken["a"] == 3600 and all(abs(taken[s] - targets[s]) < 0.1 * targets[s] for s in targets)
    assert mixing.mix_sources(docs).columns == docs.columns and mixing.mix_sources(docs.limit(0)).count() == 0


def test_few_uneven_documents_come_near_their_target(spark, tmp_path):
    rows = [(i if s != "no ids" else None, " ".join(["w"] * (1 + random.Random(i).randrange(400) ** 2 // 400)) + f" {i}", s)
            for s in ("few", "more", "no ids", "rest") for i in range({"few": 60, "more": 70, "no ids": 90}.get(s, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = mixing.mix_documents(spark, str(tmp_path)).toPandas()
    assert (got["taken"] <= 3 * got["size"]).all() and len(got) == len(rows)
    sources = got.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert len(sources) == 4 and (abs(sources["taken"] - sources["target"]) <= 0.03 * sources["target"]).all()
    mixed = mixing.mix_sources(docs).selectExpr("sum(size(split(text, ' '))) as words").first().words
    assert mixed == got["taken"].sum()


def test_leaks_of_exact_and_near_items(spark):
    items = [(i, " ".join(made_up_words(40, i))) for i in range(5)] + [(9, "too short"), (10, None)]
    around = lambda text, i: " ".join(made_up_words(70, i + 30)) + " " + text + " " + " ".join(made_up_words(50, i + 60))
    docs = [(0, around(items[0][1].upper(), 0)), (1, around(" ".join(near_copy(items[1][1].split(), 1, 5)), 1)),
            (2, around(" ".join(items[2][1].split()[:15]), 2)), (3, around("too short", 3)), (4, None), (5, ""),
            (0, around(items[0][1], 0))]
    got = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 0), (1, 1)}
    assert {(r.start_word, r.n_words, r.similarity) for r in got if r.doc_id == 0} == {(70, 40, 1.0)}


def test_long_items_with_a_changed_word_are_found(spark):
    item = made_up_words(20_000, 1, vocabulary=200)          # Many shingles occur in several places.
    docs = [(0, " ".join(made_up_words(90, 2) + near_copy(item, 1, 3) + made_up_words(90, 4))), (1, " ".join(item[:9000])),
            (2, " ".join(item[2000:])), (3, "la " * 900)]
    items = [(0, " ".join(item)), (1, "la " * 500), (2, "two words")]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(docs + [(4, "Two  words")], "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start_word, r.n_words) for r in found if r.doc_id != 3} == {
        (0, 0, 90, 20_000), (2, 0, 0, 18_000), (4, 2, 0, 5)}
    assert {(r.item_id, r.similarity) for r in found if r.doc_id == 3} == {(1, 1.0)}


def test_leaks_match_brute_force(spark):
    """Every window of an item's size, compared in plain Python."""
    items = {i: made_up_words(random.Random(i).randrange(5, 90), i, 400) for i in range(40)}
    docs = {}
    for i, words in items.items():
        rng, leak = random.Random(i + 100), near_copy(words, i % 2 * len(words) // 40, i)
        if i % 3 == 0:
            leak.insert(len(leak) // 2, "more")
        if i % 4 == 0:
            del leak[len(leak) // 3]
        docs[i] = made_up_words(rng.randrange(80), i + 200, 400) + leak + made_up_words(rng.randrange(80), i + 300, 400)
    runs = lambda words: [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    want = set()
    for d, words in docs.items():
        for i, item in items.items():
            inside, whole = runs(words), Counter(runs(item))
            for k in range(max(1, len(inside) - whole.total() + 1)):
                window = Counter(inside[k:k + whole.total()])
                common = (window & whole).total()
                if common >= 0.8 * (window.total() + whole.total() - common):
                    want.add((d, i))
    rows = lambda texts, key: spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], f"{key} long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(rows(docs, "doc_id"), rows(items, "item_id")).collect()}
    assert len(want) > 15 and got == want


def test_no_documents_and_no_items(spark):
    some, none = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([(1, "a b c d e f")], []))
    for docs, items in ((some, none), (none, some), (none, none)):
        assert benchmark_leaks.find_leaks(docs, items.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Calls and results are made up for the test.
    calls = [(1, "c", "b", "add", '{"y": 2, "x": 1}'), (1, "b", "a", "add", '{"x": "1"}'), (1, "a", "gone", "fly", "{}"),
             (1, "p", "q", "add", '{"x":1,"y":2,"z":3}'), (1, "q", "p", "add", "[1]"), (None, "n", None, "add", "{}"),
             (3, "x", None, "add", '{"x": 1, say "no"')]
    chain = [(2, f"k{i}", f"k{i - 1}", "add", '{"x": 1, "y": 1.5}') for i in range(20)]
    got = tool_calls.link_tool_calls(
        spark.createDataFrame(calls + chain, "conv_id long, call_id string, parent_id string, name string, arguments string"),
        spark.createDataFrame([(1, "c", "3"), (1, "other", "4")], "conv_id long, call_id string, content string"),
        spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "number", True)],
                              "tool string, argument string, type string, required boolean")).collect()
    by = {(r.conv_id, r.call_id): r for r in got}
    assert by[1, "c"].record == '{"arguments":{"x":1,"y":2},"id":"c","name":"add","result":"3"}'
    assert {k[1]: (r.depth, r.problems) for k, r in by.items() if k[0] == 1} == {
        "a": (0, ["unknown tool"]), "b": (1, ["missing y", "type of x"]), "c": (2, []),
        "p": (None, ["unknown z", "waits for itself"]), "q": (None, ["arguments aren't a JSON object", "waits for itself"]),
        "other": (None, ["result without a call"])}
    assert json.loads(by[1, "other"].record) == {"arguments": None, "id": "other", "name": None, "result": "4"}
    assert json.loads(by[3, "x"].record)["arguments"] == '{"x": 1, say "no"'
    assert [by[2, f"k{i}"].depth for i in range(20)] == list(range(20))
    assert json.loads(by[1, "b"].record)["result"] is None and len(got) == 27
