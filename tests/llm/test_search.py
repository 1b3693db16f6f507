"""Ranked search for many queries, against scores computed pair by pair."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from starforge.llm import search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, items, top):
    terms = lambda text: [t.translate(LOWER) for t in TERMS.findall(text or "")]
    docs = [(i, Counter(terms(t))) for i, t in rows]
    documents = sum(1 for _, c in docs if c)
    length = sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, its in asked.items():
        found = []
        for i, c in docs:
            m = 100 - 50 + 50 * sum(c.values()) * documents // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in its if t in c)
            if score > 0 and i is not None:
                found.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("top, block_terms", [(3, 100_000), (50, 40)])
def test_documents_are_ranked_as_by_scoring_every_pair(spark, documents, corpus, top, block_terms):
    texts = [t for _, t in corpus if t and len(t.split()) > 30]
    items = [(n, " ".join(texts[n % 9].split()[n : n + 25]).title() + "; " + texts[3][:40]) for n in range(30)]
    items += [(90, None), (91, "?!"), (92, "nowhere-to-be-found"), (3, texts[5][:60]), (None, texts[8][:90]), (None, "É word1")]
    table = spark.createDataFrame([(*x, "k") for x in items], "item_id long, text string, score string")
    found = search.search(documents(corpus), table, top, block_terms).collect()
    assert sorted(map(tuple, found), key=str) == plain(corpus, items, top)
    assert {r["item_id"] for r in found} == {*range(30), None}


def test_shared_nodes_give_each_query_all_its_terms_once():
    rng = np.random.default_rng(5)
    uses = rng.random((80, 25)) < rng.random(80)[:, None] ** 2
    uses = uses[uses.any(1)]
    term, query = np.nonzero(uses)
    graph = search.share(query, term.astype(np.uint64), 25)
    assert graph.levels and len(graph.parts) < uses.sum() / 2
    impact = rng.integers(1, 1000, (len(uses), 4))
    at, doc = np.nonzero(impact)
    assert (search.scores(graph, doc, at, impact[at, doc], 4) == uses.T.astype(int) @ impact).all()


def test_empty_tables_find_nothing(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(documents([(1, "a")]), none).count() == 0
    assert search.search(documents([]), one).count() == 0
