"""Quality rules, quality classifier and language model."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starforge.llm import classifier, lm, rules

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def scores(asked, training):
    """Scores of the rows asked for, under a model of the others."""
    rows = asked.withColumn("known", F.lit(False)).unionByName(training.withColumn("known", F.lit(True)))
    return lm.score(rows, F.col("known")).where("not learned")


def test_rule_counts(documents, corpus):
    again = "one two three four five six seven eight nine ten\n"
    rows = [*corpus, (200, again * 5 + "#*$%&|<> tail"), (201, " \n \nx\nx\n y"), (202, "é ü\n" * 3)]
    found = {(r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
             for r in rules.judge(documents(rows), documents([]).selectExpr("doc_id", "1 as quality")).collect()}
    want = set()
    for i, text in rows:
        words, text = WORDS.findall(text or ""), text or ""
        lines = Counter(x for x in text.split("\n") if WORDS.search(x))
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {k + n for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for n in range(8)}
        want.add((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines),
                  len(again), len(words) < 20 or 100 * len(again) > 30 * len(words)))
    assert found == want


def test_forest_rejects_unusual_documents_only(spark, documents):
    rng = random.Random(1)
    plain = lambda: " ".join(rng.choice(["river", "stone", "green", "walks", "under", "night"]) + str(rng.randrange(99)) for _ in range(60))
    rows = [(i, plain()) for i in range(300)] + [(i, plain().replace(" ", " $$$ <|> ")) for i in range(300, 306)]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300, 2)] + [(None, 1), (4, None)], "doc_id long, quality int")
    docs = documents([*rows, (None, None)])
    kept = rules.passing(docs, labels)
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns and not ids & {*range(300, 306), None} and len(ids) > 290


def test_forest_rejects_a_document_whose_like_is_in_no_sample(spark, documents, monkeypatch):
    monkeypatch.setattr(rules, "TREES", 1)  # so that few documents are sampled
    rng = random.Random(3)
    plain = lambda: " ".join(rng.choice(["river", "stone", "green", "walks", "under", "night"]) + str(rng.randrange(10, 99)) for _ in range(60))
    rows = [(i, plain()) for i in range(4000)] + [(4000, plain().replace("e", "$"))]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 4000, 2)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in rules.passing(documents(rows), labels).select("doc_id").collect()}
    assert 4000 not in kept and len(kept) > 3900


def test_classifier_tells_held_out_documents_apart(spark, documents):
    rng = random.Random(2)
    good, bad = [[f"{c}{n}" for n in range(200)] for c in "gb"]
    rows = [(i, " ".join(rng.choice((good if i % 2 else bad) if rng.random() < 0.4 else good + bad) for _ in range(80))) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(None, 1), (700, 1)], "doc_id long, quality int")
    scored = {r["doc_id"]: r for r in classifier.score(documents([*rows, (700, None), (701, ""), (702, "new " * 9000)]), labels).collect()}
    assert len(scored) == 603 and all(0 <= r["score"] <= 1 for r in scored.values())
    assert scored[700]["score"] == scored[701]["score"]
    held = [r for i, r in scored.items() if i < 600 and r["held_out"]]
    assert {r["doc_id"] for r in held} == {i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum((r["score"] > 0.5) == (r["doc_id"] % 2 == 1) for r in held) > 0.9 * len(held)


def test_without_labels_every_score_is_a_half(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in classifier.score(documents([(1, "a b"), (2, None)]), none).collect()} == {0.5}
    assert rules.judge(documents([]), none).count() == 0


def test_language_model(documents, corpus, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 300)  # so that some words are rare here
    train = [r for r in corpus if r[0] is not None and r[0] % 3]
    tokens = lambda t: [*WORDS.findall((t or "").translate({c: c + 32 for c in range(65, 91)})), None]
    count = Counter(x for _, t in train for x in tokens(t))
    total, share = sum(count.values()), 0.1 * (len(count) + 1)
    rows = [*corpus, (300, "never SEEN Word1 word1")]
    found = scores(documents(rows), documents(train)).collect()
    want = sorted((len(x), sum(count[w] > 0 for w in x), round(sum(math.log10((count[w] + 0.1) / (total + share)) for w in x), 6))
                  for x in (tokens(t) for _, t in rows))
    assert sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found) == want
    assert {r["train_tokens"] for r in found} == {total} and all(r["score"] < 0 for r in found)


def test_classes_help_where_word_order_tells(documents):
    rng = random.Random(5)
    names, verbs = [f"n{i}" for i in range(60)], [f"v{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choice(names) + " " + rng.choice(verbs) for _ in range(50))) for i in range(200)]
    found = scores(documents(rows[:20]), documents(rows[20:])).collect()
    assert sum(r["score"] for r in found) > 0.9 * sum(r["base_score"] for r in found)
    assert scores(documents([(1, "a")]), documents([])).first()["n_known"] == 0


def test_every_word_gets_the_class_of_its_surroundings(documents, monkeypatch):
    for name, size in {"CORE": 60, "CLASSED": 90, "FREQUENT": 150}.items():
        monkeypatch.setattr(lm, name, size)  # so that most words are rare here
    rng = random.Random(6)
    common, rare = ([[f"{c}{k}{n}" for n in range(size)] for c in "nv"] for k, size in (("x", 25), ("y", 1500)))
    pick = lambda side: rng.choice(common[side] if rng.random() < 0.6 else rare[side])
    rows = [(i, " ".join(pick(0) + " " + pick(1) for _ in range(50))) for i in range(300)]
    in_order = lambda first, second: " ".join(rng.choice(rare[first]) + " " + rng.choice(rare[second]) for _ in range(50))
    asked = [(i, in_order(0, i % 2)) for i in range(300, 340)]  # odd ones alternate as the training texts do
    found = {r["doc_id"]: r["score"] - r["base_score"] for r in scores(documents(asked), documents(rows)).collect()}
    assert min(x for i, x in found.items() if i % 2) > max(x for i, x in found.items() if i % 2 == 0)


def test_best_classes_equal_those_of_single_words():
    random_ = np.random.default_rng(1)
    size = lm.CLASSES + 2
    between = random_.integers(0, 50, (size, size)).astype(float)
    around = random_.integers(0, 4, (20, 2, size)) * (random_.random((20, 2, size)) < 0.2)
    around[:, 1, 0] += np.maximum(around[:, 0].sum(1) - around[:, 1].sum(1), 0)
    around[:, 0, 0] += np.maximum(around[:, 1].sum(1) - around[:, 0].sum(1), 0)
    word, near = np.nonzero(around.reshape(20, -1))
    found = lm.best_classes(between, np.searchsorted(word, np.arange(21)), near, around.reshape(20, -1)[word, near])
    assert found.tolist() == [int(np.argmax(lm._gains(between, *a.astype(float), 0.0))) for a in around]
