"""Benchmark items in documents, against a search of all places."""

import hashlib
import re

from starforge.llm import contamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORDS.findall((text or "").translate(LOWER))


def plain(rows, items):
    spans = {}
    for item, text in items:
        its = words(text)
        size = min(10, len(its))
        for at in range(len(its) - size + 1 if its else 0):
            spans.setdefault(tuple(its[at : at + size]), set()).add(item)
    out = []
    for i, text in rows:
        its, hit, found = words(text), set(), set()
        for size in {len(s) for s in spans}:
            for at in range(len(its) - size + 1):
                if tuple(its[at : at + size]) in spans:
                    hit |= set(range(at, at + size))
                    found |= spans[tuple(its[at : at + size])]
        listed = sorted(str(x) for x in found if x is not None)
        out.append((i, len(its), len(hit), listed))
    return sorted(out, key=str)


def test_items_are_found_as_by_a_search_of_all_places(spark, documents, corpus):
    texts = [t for _, t in corpus if t and len(t.split()) > 40]
    cut = lambda n, at, size: " ".join(texts[n].split()[at : at + size])
    items = [(1, cut(0, 5, 10).upper()), (2, cut(1, 0, 25)), (3, cut(0, 5, 9) + " unseen word here"), (10, cut(3, 7, 4)), (11, cut(4, 2, 1)),
             (12, cut(5, 1, 30) + ", " + cut(6, 0, 12)), (13, None), (14, "..."), (2, cut(1, 0, 25)), (20, cut(1, 3, 14)), (None, cut(7, 0, 12)),
             (21, "a b " * 9), (22, "a b a b a b a b a")]
    rows = [*corpus, (300, "É " + cut(1, 0, 25).replace(" ", "--") + " É"), (301, cut(0, 5, 9)), (302, "A B " * 5), (303, cut(2, 0, 9) + "É")]
    table = spark.createDataFrame([(*x, "k", 1) for x in items], "item_id long, text string, key string, span int")
    found = sorted(map(tuple, contamination.overlaps(documents(rows), table).collect()), key=str)
    want = plain(rows, items)
    assert found == want
    assert sum(1 for x in want if x[2]) > 8 and any(len(x[3]) > 1 for x in want)


def test_empty_tables_hit_nothing(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination.overlaps(documents([(1, "a b")]), none).collect()] == [(1, 2, 0, [])]
    assert contamination.overlaps(documents([]), spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0


def test_the_report_has_a_digest_of_the_items(spark, documents, tmp_path):
    text = " ".join(f"w{n}" for n in range(12))
    documents([(1, text), (2, "w1 w2"), (3, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, text), (10, text)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r["doc_id"]: tuple(r)[1:] for r in contamination.contaminated_documents(spark, str(tmp_path)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert rows == {1: (12, 12, 2, digest("10,9"), True), 2: (2, 0, 0, digest(""), False), 3: (0, 0, 0, digest(""), False)}
