"""Token counts against direct encoding, and what the cache keeps from being encoded."""

import os

import pytest
from pyspark.sql import functions as F

from corpus_rows import made_up_words
from pagevec.llm import token_counts
from pagevec.llm.token_counts import cached_counts, count_tokens, cut_text, load_counter

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["Two words.", "Two words.", "two  WORDS.", "", None, " \n\t ", "it's <|endoftext|> here", "äöü 漢字 🙂",
         " ".join(made_up_words(3000, 1)), "x" * 5000]
DOCS = "doc_id long, text string, digest int, n_tokens string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, "taken") for i, t in enumerate(texts)], DOCS)


def counts(rows):
    return {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows.collect()}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_direct_encoding(spark, tmp_path, name):
    path = os.path.join(FOLDER, name)
    if name.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = lambda text: len(model.encode(text))
    else:
        from tokenizers import Tokenizer
        model = Tokenizer.from_file(path)
        size = lambda text: len(model.encode(text, add_special_tokens=False).ids)
    got = counts(count_tokens(documents(spark, TEXTS), path, str(tmp_path)))
    assert got == {i: (len((t or "").encode()), size(t or "")) for i, t in enumerate(TEXTS)}


def test_only_new_texts_are_encoded_and_each_once(spark, tmp_path, monkeypatch):
    path, batches = os.path.join(FOLDER, "byte_bpe_50k.json"), []

    def watched(texts, name, data):
        batches.append(sorted(r.text for r in texts.collect()))
        return encode(texts, name, data)

    encode = token_counts.encode_texts
    monkeypatch.setattr(token_counts, "encode_texts", watched)
    first = counts(count_tokens(documents(spark, ["a b", "a b", "c"]), path, str(tmp_path)))
    monkeypatch.setattr(token_counts, "FEW_DIGESTS", 0)  # The way for many missing texts.
    second = counts(count_tokens(documents(spark, ["c", "a b", "d", "d"]), path, str(tmp_path)))
    count_tokens(documents(spark, ["d"]), path, str(tmp_path))
    assert batches == [["a b", "c"], ["d"]]
    assert first == {0: (3, 2), 1: (3, 2), 2: (1, 1)} and second == {0: (1, 1), 1: (3, 2), 2: (1, 1), 3: (1, 1)}


def test_normalised_copies_share_an_entry(spark, tmp_path):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    lower = lambda text: F.lower(F.coalesce(text, F.lit("")))
    got = counts(count_tokens(documents(spark, ["One Two", "one two", "ONE TWO"]), path, str(tmp_path), lower))
    (folder,) = tmp_path.iterdir()
    assert set(got.values()) == {(7, 2)} and cached_counts(spark, str(folder)).count() == 1


def test_long_texts_are_cut_without_changing_the_count():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    with open(path, "rb") as file:
        data = file.read()
    text = " ".join(made_up_words(500, 2)) + "  two  spaces, it's \n a line " * 40 + "one two three " * 200
    parts, count = list(cut_text(text, 50)), load_counter(path, data)
    assert "".join(parts) == text and len(parts) > 50
    assert token_counts.can_be_cut(path, data) and sum(count(parts)) == count([text])[0]


def test_empty_table(spark, tmp_path):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    assert count_tokens(documents(spark, []), path, str(tmp_path)).collect() == []
