"""Duplicates of documents, passages, lines and embeddings against brute force."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest

from corpus_rows import components, made_up_words, near_copy, words_of
from pagevec.llm import near_duplicates
from pagevec.llm.embeddings import near_duplicate_vectors
from pagevec.llm.lines import remove_repeated_lines
from pagevec.llm.near_duplicates import near_duplicate_classes
from pagevec.llm.passages import documents_with_repeats, remove_repeated_passages

DOCS = "doc_id long, text string"


def similar_texts():
    """Copies, near copies on both sides of the threshold, short, empty and null texts."""
    base = made_up_words(300, 1)
    texts = [" ".join(near_copy(base, k, k)) for k in range(0, 30, 2)]
    texts += [" ".join(base).upper(), " ".join(base), "one", "ONE", "one two", "", None, " \t", " ".join(base) * 40]
    return [(i + 10, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, words, percent):
    rows, sets = similar_texts(), {}
    for i, text in rows:
        w = [x.lower() for x in words_of(text)]
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components(sets, links)
    # An exact redelivery of a row, and a row without an id.
    got = near_duplicate_classes(spark.createDataFrame(rows + [rows[0], (None, rows[0][1])], DOCS), words, percent).collect()
    assert len(got) == len(rows) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), want[i]) for i in sets}
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_near_duplicates_meet_in_bounded_groups(spark, monkeypatch):
    base = made_up_words(400, 1)
    rows = [(i, " ".join(near_copy(base, 1, i))) for i in range(100)]

    def watched(make, most, key):
        def made(*settings):
            run = make(*settings)

            def checked(group):
                assert group.groupby(key).size().max() <= most
                return run(group)
            return checked
        return made

    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 10)
    monkeypatch.setattr(near_duplicates, "possible_links", watched(near_duplicates.possible_links, 50, ["band", "key"]))
    monkeypatch.setattr(near_duplicates, "confirmed_links", watched(near_duplicates.confirmed_links, 1, ["node"]))
    got = near_duplicate_classes(spark.createDataFrame(rows + [rows[7]] * 50, DOCS)).collect()
    assert len(got) == 150 and {r.component_id for r in got} == {0}


def test_repeated_passages_match_brute_force(spark, tmp_path):
    shared, window = made_up_words(120, 2), 50
    rows = [(i, " ".join(made_up_words(37 * i, i + 50) + shared[i:i + 49 + i] + made_up_words(60, i + 90)))
            for i in range(12)] + [(20, " ".join(shared)), (21, " ".join(shared)), (22, "short"), (23, ""), (24, None)]
    first = {}
    for i, text in rows:
        w = words_of(text)
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    want = {}
    for i, text in rows:
        w = words_of(text)
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                gone[k:k + window] = [True] * window
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        want[i] = (len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert sum(n for _, n, _ in want.values()) > 300
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    got = remove_repeated_passages(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want


def without_repeated_runs(rows, counts):
    """Cuts every run of lines that ``counts`` and that occurs earlier."""
    runs, first = {}, {}
    for i, text in rows:
        lines = text.split("\n") if text is not None else []
        runs[i] = [(k, e) for k in range(len(lines)) for e in range(k + 1, len(lines) + 1) if counts(lines[k:e])]
        for k, e in runs[i]:
            first.setdefault(tuple(lines[k:e]), (i, k))
    want = {}
    for i, text in rows:
        lines = text.split("\n") if text is not None else []
        gone = {j for k, e in runs[i] if first[tuple(lines[k:e])] < (i, k) for j in range(k, e)}
        want[i] = (None if text is None else "\n".join(x for j, x in enumerate(lines) if j not in gone), len(gone))
    return want


def test_repeated_lines_match_brute_force(spark):
    run = [f"line {i}" for i in range(8)]
    texts = ["\n".join(run), "\n".join(["own", *run[2:6], "end"]), "\n".join(run[:2]), "\n".join(run[5:] + run[5:]),
             "a\na\na\na\na", "", None, "\n".join(run)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in rows], DOCS + ", starts string, n_removed int")
    got = remove_repeated_lines(docs, few_words=0).collect()
    assert {r.doc_id: (r.text, r._n_removed) for r in got} == without_repeated_runs(rows, lambda run: len(run) > 2)
    assert {(r.starts, r.n_removed) for r in got} == {("kept", 7)}


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_runs_count_by_their_words(spark, seed):
    """Runs of any length, among few different lines, so that copies overlap and meet."""
    rng = random.Random(seed)
    lines = ["", "}", "a b", "c d e", *(" ".join(made_up_words(n, n)) for n in (4, 7, 11))]
    pieces = [[rng.choice(lines) for _ in range(rng.randrange(1, 12))] for _ in range(8)]
    rows = [(i, "\n".join(x for _ in range(rng.randrange(1, 5)) for x in [*rng.choice(pieces), f"own {rng.random()}"][:rng.randrange(4, 13)]))
            for i in range(30)]
    words = lambda run: sum(len(words_of(x)) for x in run)
    got = remove_repeated_lines(spark.createDataFrame(rows, DOCS), 3, 20, 9).collect()
    want = without_repeated_runs(rows, lambda run: words(run) >= 20 or len(run) >= 3 and words(run) >= 9)
    assert sum(n for _, n in want.values()) > 50
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == want


def test_closing_braces_and_blank_lines_stay(spark):
    licence = "\n".join(" ".join(made_up_words(9, i)) for i in range(6))
    code = "  if (x) {{\n    y += {};\n}}\n}}\n}}\n\n\n\n\nend"
    texts = [f"{licence}\nint f{i}() {{\n{code.format(i)}" for i in range(2)]
    got = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], texts[1].removeprefix(licence + "\n")]


def test_long_runs_of_few_lines_go(spark):
    one, short = " ".join(made_up_words(50, 1)), " ".join(made_up_words(49, 2))
    upper, lower = " ".join(made_up_words(30, 3)), " ".join(made_up_words(20, 4))
    texts = ["\n".join([one, short, "between", upper, lower]), one, short, f"own\n{one}\nend", f"{upper}\n{lower}\nend",
             f"{lower}\n{upper}", f"new\n{short}\n{short}\nend"]
    got = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == {
        0: (texts[0], 0), 1: ("", 1), 2: (short, 0), 3: ("own\nend", 1), 4: ("end", 2), 5: (texts[5], 0),
        6: (texts[6], 0)}


def test_a_row_delivered_many_times_is_one_document(spark):
    text = "a\nb\nc\nd"
    rows = [(1, text)] * 500 + [(2, f"own\n{text}")] * 500 + [(2, "own")]
    got = (remove_repeated_lines(spark.createDataFrame(rows, DOCS), few_words=0)
           .groupBy("doc_id", "text", "n_removed").count())
    assert {tuple(r) for r in got.collect()} == {(1, text, 0, 500), (2, "own", 4, 500), (2, "own", 0, 1)}


def test_near_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(64)
    vectors = [centre + rng.standard_normal(64) * s for s in np.linspace(0, 0.25, 40)]
    vectors += list(rng.standard_normal((20, 64))) + [centre, centre, centre * 2, np.zeros(64)]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(90, None, 0), (91, [float("nan")] * 64, 0), (92, rows[0][1], None), (93, rows[0][1][:8], 0), (94, [], 0)]
    links = []
    for (a, x, la), (b, y, lb) in combinations([r for r in rows if r[0] < 63], 2):
        x, y = np.array(x), np.array(y)
        if la == lb and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
            links.append((a, b))
    classes = components([r[0] for r in rows], links)
    want = {i: (sum(i in e for e in links), classes[i]) for i in classes}
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicate_classes(none).count() == 0
    assert documents_with_repeats(none).count() == 0
    assert remove_repeated_lines(none).count() == 0
    assert near_duplicate_vectors(
        spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
