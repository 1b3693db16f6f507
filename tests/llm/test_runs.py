"""Periodic stretches of texts, against a search with every period."""

import hashlib
import random
import re

import numpy as np
import pytest

from starforge.llm import runs


def plain(words, least=24):
    """All runs: for each period, the stretches that keep it; of equal stretches the smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, 3 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def texts(seed, count):
    """Invented word lists with nested repeats."""
    rng = random.Random(seed)
    for _ in range(count):
        kinds = rng.choice([1, 2, 3, 30])
        out = []
        while len(out) < rng.choice([5, 60, 300, 900]):
            part = [rng.randrange(kinds) for _ in range(rng.randrange(1, 60))]
            if rng.random() < 0.5:
                part = part[: rng.randrange(1, 4)] * rng.randrange(1, 30) + part
            part = part * rng.randrange(1, 6)
            out += part + part[: rng.randrange(len(part))]
        yield [f"w{x}" for x in out]


@pytest.mark.parametrize("seed", range(6))
def test_all_runs_are_found(seed):
    for words in texts(seed, 40):
        hashes = np.array([int.from_bytes(hashlib.md5(w.encode()).digest()[:8], "big") for w in words], np.uint64)
        assert [tuple(r) for r in runs.runs(hashes, len(words)).tolist()] == plain(words)


def test_documents_keep_the_first_period(documents, corpus):
    rows = [r for r in corpus if len(r[1] or "") < 20_000] + list(enumerate([" ".join(w) + "\n" for w in texts(9, 30)], 200))
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = plain(words)
        gone = {at for s, n, p in found for at in range(s + p, s + n)}
        want.append((i, found, " ".join(w for at, w in enumerate(words) if at not in gone)))
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["text"]) for r in runs.collapsed(documents(rows)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_the_report_names_the_run_with_the_most_periods(documents):
    text = " ".join(["a b c"] * 8 + ["x"] + ["d"] * 24 + ["y"] + ["e"] * 24)
    rows = {r["doc_id"]: r for r in runs.report(documents([(1, text), (2, None)])).collect()}
    one, none = rows[1], rows[2]
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(one)[1:6] == (3, 25, 24, 1, 24000)
    assert one["runs_sha256"] == digest("0,24,3\n25,24,1\n50,24,1\n") and one["collapsed_sha256"] == digest("a b c x d y e")
    assert tuple(none)[1:] == (0, None, None, None, None, digest(""), digest(""))


def test_a_long_text_with_a_long_period(documents):
    part = [f"w{n % 4999}" for n in range(5000)]
    words = ["x"] * 30 + part * 4 + part[:7] + ["end"]
    row = runs.collapsed(documents([(1, " ".join(words))])).first()
    assert [tuple(x) for x in row["runs"]] == [(0, 30, 1), (30, 20007, 5000)]
    assert row["text"].split(" ") == ["x", *part, "end"]


def test_an_empty_table_has_no_rows(documents):
    assert runs.report(documents([])).count() == 0
