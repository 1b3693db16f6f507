"""Near-duplicate vectors and documents, and repeated passages, against comparisons of all rows."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from starforge.llm import near, passages, vectors

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def groups(ids, pairs):
    """Links and smallest connected id per position."""
    least = list(range(len(ids)))
    order = sorted(range(len(ids)), key=lambda i: ids[i])
    rank = {i: r for r, i in enumerate(order)}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b], key=lambda i: rank[i])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    links = Counter(x for pair in pairs for x in pair)
    return [(ids[i], links[i], ids[least[i]]) for i in range(len(ids))]


def test_documents_link_as_in_a_comparison_of_all_pairs(documents, corpus):
    rows = [r for r in corpus if r[0] is not None]

    def grams(text):
        words = WORDS.findall(text or "")
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for _, t in rows]
    pairs = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    found = near.near_duplicates(documents(rows)).select("id", "n_links", "component_id").collect()
    assert sorted(map(tuple, found)) == sorted(groups([i for i, _ in rows], pairs))


def test_one_document_of_each_class_stays_with_its_columns(documents, corpus):
    docs = documents(corpus)
    kept = near.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert ids[4] == 1 and ids[103] == 1 and ids[104] == 0 and ids[100] == ids[101] == 1


@pytest.mark.parametrize("length", [5, 50])
def test_repeated_passages_are_removed_as_by_a_search_of_all_windows(documents, corpus, length):
    rows = list(dict.fromkeys(r for r in corpus if r[0] is not None))
    words = {i: WORDS.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][at : at + length]), i)
    want = []
    for i, its in words.items():
        gone = set()
        for at in range(len(its) - length + 1):
            if first[tuple(its[at : at + length])] < i:
                gone |= set(range(at, at + length))
        want.append((i, len(its), len(gone), " ".join(w for at, w in enumerate(its) if at not in gone)))
    assert sum(w[2] for w in want) > 500
    assert sorted(map(tuple, passages.without_repeats(documents(rows), length).collect())) == sorted(want)


def test_vectors_link_as_in_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    data = [(i, (centres[i % 12] + rng.normal(size=16) * 0.12 * (i % 5)).astype(np.float32).tolist(), i % 2) for i in range(400)]
    data += [(400, data[0][1], 0), (401, data[0][1], None), (402, None, 0), (403, [0.0] * 16, 0), (404, [], 0),
             (405, [float("nan")] * 16, 0), (406, [None] * 16, 0), (407, [1.0, 2.0], 0), (408, [2.0, 4.0], 0), (409, [float("inf")] * 16, 1)]
    usable = [(i, np.array(v, float), label) for i, v, label in data if i < 401 or i in (407, 408)]
    at = {i: n for n, (i, _, _) in enumerate(data)}
    pairs = [(at[i], at[j]) for i, v, a in usable for j, w, b in usable
             if i < j and a == b and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93]
    assert len(pairs) > 100
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int").selectExpr("*", "'x' as key", "1 as copies")
    found = vectors.near_duplicates(table).select("id", "n_links", "component_id").collect()
    assert sorted(map(tuple, found)) == sorted(groups([r[0] for r in data], pairs))


def test_empty_tables_give_empty_results(spark, documents):
    assert near.near_duplicates(documents([])).count() == 0
    assert passages.without_repeats(documents([])).count() == 0
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_texts_without_words_keep_an_empty_digest(documents):
    row = passages.without_repeats(documents([(1, None)])).first()
    assert hashlib.sha256(row["text"].encode()).hexdigest() == hashlib.sha256(b"").hexdigest() and row["n_removed"] == 0
