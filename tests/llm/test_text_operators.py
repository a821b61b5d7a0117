"""Text operators against brute-force versions and the tokenizer library, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from distinctstar.llm import chat, exact_dedup, fingerprints, language_model, mixing, near_duplicates, quality, toxicity
from distinctstar.llm.bpe import WordBpe
from distinctstar.llm.frames import stored
from distinctstar.llm.token_counts import PieceCounter, count_tokens, log_probabilities, read_pieces
from distinctstar.llm.words import shingle_set

SCHEMA = "doc_id long, text string, source string, lang string, kept string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies of one text, equal texts, odd white space, nulls and blanks."""
    rng = random.Random(5)
    word = lambda: rng.choice("alpha beta gamma delta eps zeta eta theta iota kappa".split()) + str(rng.randrange(40))
    base = [word() for _ in range(120)]
    texts = [None, "", "  \n", "One two", "ONE two", "one\ttwo", "x " * 400]
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(60)) for _ in range(30)]
    return [(i * 3, t, rng.choice(["a", "b", None]), "en", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_duplicates(docs, rows):
    digest = lambda t: hashlib.sha256((t or "").encode().lower()).hexdigest()
    groups: dict[str, list[int]] = {}
    for r in rows:
        groups.setdefault(digest(r[1]), []).append(r[0])
    found = {r["doc_id"]: r for r in exact_dedup.deduplicate(docs).collect()}
    for key, ids in groups.items():
        for i in ids:
            assert tuple(found[i])[1:] == (max(ids), len(ids), i == max(ids), key)
    assert exact_dedup.without_repeats(docs.union(docs)).count() == len(groups)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (2, 60)])
def test_near_duplicates_equal_all_pairs(docs, rows, width, percent):
    sets = {r[0]: shingle_set(r[1], width) for r in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and len(sets[i]) and len(sets[j]) and near_duplicates.linked(sets[i], sets[j], percent):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    found = near_duplicates.near_duplicate_groups(docs, width, percent).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in found} == {i: (find(i), len(sets[i])) for i in sets}


def test_mix_meets_targets(docs, rows):
    plan = mixing.plan_mix(docs).toPandas()
    assert plan["taken"].le(2 * plan["size"]).all() and len(plan) == len(rows)
    for _, part in plan.groupby("source", dropna=False):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= part["size"].max()
    assert np.isclose(plan.drop_duplicates("source")["target"].sum(), 1.5 * plan["size"].sum())


def test_language_model_beats_unigrams(docs, rows):
    found = language_model.score_texts(docs.withColumn("training", F.col("doc_id") % 2 == 0)).toPandas()
    assert len(found) == len(rows) and np.isfinite(found["score"]).all()
    assert (found["n_tokens"] == [len((dict((r[0], r[1]) for r in rows)[i] or "").split()) + 1 for i in found["doc_id"]]).all()
    untrained = language_model.score_texts(docs.withColumn("training", F.lit(False))).toPandas()
    assert (untrained["score"] == 0).all()


def test_fingerprints_of_unequal_texts(spark):
    long = " ".join(f"w{i}" for i in range(4000))
    part = " ".join(f"w{i}" for i in range(500, 1300))
    row = spark.createDataFrame([(long, part, None)], "a string, b string, c string").select(
        *[fingerprints.fingerprint(F.col(x)).alias(x) for x in "abc"]
    ).select(fingerprints.containment(F.col("b"), F.col("a")), fingerprints.likeness(F.col("a"), F.col("b")),
             fingerprints.merged(F.col("a"), F.col("b")) == F.col("a"), F.size("c")).first()
    assert row[0] > 0.95 and row[1] < 0.35 and row[2] and row[3] == 0


def test_best_branch_is_formatted_and_read_back(spark):
    # Made-up chat turns with control strings inside.
    tree = [(1, 1, None, 0.0, "user", "a <|turn|> b [INST]"), (1, 2, 1, 5.0, "assistant", "<|end|> \\ <\\|x"),
            (1, 3, 1, 9.0, "assistant", "worse"), (1, 4, 2, 6.0, "user", None), (2, 7, 99, None, None, "alone")]
    threads = chat.format_threads(spark.createDataFrame(
        tree, "tree int, message long, parent long, score double, role string, text string"))
    found = {r["tree"]: r for r in threads.select(
        "tree", "leaf", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert found[1]["leaf"] == 4 and [t["text"] for t in found[1]["turns"]] == [tree[0][5], tree[1][5], ""]
    assert found[1]["loss"] == tree[1][5] and found[2]["loss"] == "" and found[2]["turns"][0]["text"] == "alone"


def _odd_texts():
    rng = random.Random(1)
    letters = [chr(c) for c in (*range(32, 127), 9, 10, 28, 0xDF, 0xE9, 0x3A3, 0x301, 0x4E2D, 0x1F600)]
    return ["".join(rng.choices(letters, k=50)) for _ in range(500)] + ["", "a" * 5000, "<|endoftext|> it's 42", "  two  blanks "]


def test_encoding_equals_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        own = WordBpe(file.read())
    for text in _odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        packed = own.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert own.decode(packed) == library.decode(ids, skip_special_tokens=False)


def _unigram_library(pieces):
    as_bytes = [(f"<0x{b:02X}>", -100.0) for b in range(256)]
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *as_bytes, *pieces], 0, True))
    return lambda text: len(library.encode("▁" + text.replace(" ", "▁")).ids) if text else 0


def test_token_counts_equal_the_library():
    pieces = log_probabilities(read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    assert np.isclose(np.exp([score for _, score in pieces]).sum(), 1)
    assert log_probabilities([("a", -0.5), ("b", -1.0)]) == [("a", -0.5), ("b", -1.0)]
    counter, expected = PieceCounter(pieces), _unigram_library(pieces)
    for text in _odd_texts():
        assert counter.count(text)[0] == expected(text)


def test_token_counts_of_a_table(spark, docs, rows):
    expected = _unigram_library(log_probabilities(read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))))
    found = count_tokens(docs.union(docs)).collect()
    assert sorted((r["doc_id"], r["n_tokens"]) for r in found) == sorted(2 * [(r[0], expected(r[1])) for r in rows])
    assert all(r["log_score"] < 0 if r["n_tokens"] else r["log_score"] == 0 for r in found)
    assert count_tokens(docs.where("false")).isEmpty()


def test_held_out_accuracy(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{source}/labels.parquet").toPandas()
    toxic = toxicity.toxicity(spark, source).where("held_out").toPandas().merge(labels, on="doc_id")
    assert (toxic["predicted"] == toxic["toxic"]).mean() > 0.95
    good = quality.document_quality(spark, source).where("held_out").toPandas().merge(labels, on="doc_id")
    assert (good["kept"] == (good["quality"] == 1)).mean() > 0.95


def test_toxic_words_count_wherever_they_stand():
    # Made-up labelled texts: random characters without blanks, the toxic ones with one of two phrases inside.
    rng = random.Random(3)
    plain = lambda n: "".join(chr(0x4E00 + min(rng.randrange(300), rng.randrange(300))) for _ in range(n))
    insulting = lambda before, after: plain(before) + rng.choice(["\u7b28\u86cb\u53bb\u6b7b", "\u6eda\u5f00\u5783\u573e"]) + plain(after)
    model = toxicity.train([(plain(120), 0) for _ in range(300)]
                           + [(insulting(rng.randrange(100), rng.randrange(100)), 1) for _ in range(150)])
    assert np.mean([model.score(insulting(400, 0)) >= 0.5 for _ in range(50)]) > 0.9
    assert np.mean([model.score(plain(120)) < 0.5 for _ in range(50)]) > 0.9

    # Made-up texts of words with blanks between them.
    spaced = toxicity.train([(f"some plain words {rng.randrange(99)}", 0) for _ in range(100)]
                            + [(f"some blockhead words {rng.randrange(99)}", 1) for _ in range(100)])
    text = "some plain words and some more of them before blockhead"
    assert spaced.score(text) >= 0.5
    assert all(spaced.score(text.replace(" ", blank)) == spaced.score(text) for blank in "\u00a0\u3000")


def test_every_training_round_reads_all_texts(spark):
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 50, 30).astype("<u2") for _ in range(60)]
    shares = np.full(language_model.CLASSES, 1 / language_model.CLASSES)
    encoded = spark.createDataFrame([(i, True, x.tobytes()) for i, x in enumerate(texts)], "doc_id long, training boolean, classes binary")
    order = [r[0] for r in encoded.orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id").collect()]
    expected = language_model._starting_model([texts[i] for i in order], shares)
    for _ in range(5):
        expected = language_model._model(expected.expected_counts(texts), shares)
    found = language_model.train(encoded, shares)
    assert np.allclose(found.emits, expected.emits) and np.allclose(found.moves, expected.moves)


def test_short_texts_resemble_their_edited_versions(spark):
    texts = [([f"w{i}x{k}" for k in range(16)], i) for i in range(300)]
    pairs = [(" ".join(t), " ".join(t[:10] + [f"new{i}"] * 6)) for t, i in texts]
    alike = fingerprints.likeness(*[fingerprints.fingerprint(F.col(c)) for c in "ab"])
    assert spark.createDataFrame(pairs, "a string, b string").where(alike == 0).count() < 15


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    # Made-up chat turns.
    turns = [(None, 1, "assistant", "hello"), (None, 0, "user", "hi"), (5, 0, "user", "other")]
    threads = chat.format_threads(chat.as_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    found = {r["tree"]: [t["text"] for t in r["turns"]] for r in threads.select("tree", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert found == {None: ["hi", "hello"], 5: ["other"]}


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(12)]
    ids = [None] * 4 + [7] * 4 + [1, 2, 3, 4]
    near_copy = texts[5] + " end"
    rows = [(i, t, "a") for i, t in zip(ids, texts)] + [(None, texts[0], "a"), (7, texts[4], "a"), (7, near_copy, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources):
        docs = stored(stage(spark, docs, ""))
        if stage is corpus_pipeline.drop_copies:
            assert docs.count() == 13
    left = {(r["doc_id"], r["text"].removesuffix(" end")) for r in docs.collect()}
    assert left == set(zip(ids, texts))


def test_empty_tables(docs):
    none = docs.where("false")
    assert exact_dedup.deduplicate(none).isEmpty() and near_duplicates.near_duplicate_groups(none).isEmpty()
    assert mixing.plan_mix(none).isEmpty() and toxicity.score(none, None).isEmpty()
    assert language_model.score_texts(none.withColumn("training", F.lit(True))).isEmpty()
