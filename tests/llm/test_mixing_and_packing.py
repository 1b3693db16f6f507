"""Source mixing, packing into sequences, and the pipeline's stages."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starforge.llm import mixing, packing
from starforge.llm.words import texts_of

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_targets_are_capped_and_the_excess_is_shared(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 10), ("c", 400), (None, 90)], "source string, source_size long")
    # weights 1, 2, 3, 1; b is full at 30, so 570 are shared by 1, 3 and 1
    assert {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()} == pytest.approx(
        {"a": 114, "b": 30, "c": 342, None: 114})


def test_mix_comes_near_its_targets_and_repeats_itself(documents, corpus):
    docs = documents([r for r in corpus if r[0] != 105])
    runs = [sorted(map(tuple, mixing.copies(docs).select("key", "size", "source_size", "target", "copies").collect())) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == docs.count()
    taken = defaultdict(int)
    for _, size, source_size, target, copies in runs[0]:
        assert 0 <= copies <= 3
        taken[source_size, target] += size * copies
    assert len(taken) == 4 and all(abs(words - target) <= 0.1 * target + 200 for (_, target), words in taken.items())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixing.mix(documents([])).count() == 0


def test_every_token_has_one_place(documents, corpus):
    rows = [*corpus, (107, "<|endoftext|> [SEP] x" * 3), (108, "y" * 50_000), (109, "a<|startoftext|>"), (110, "<|endoftext|>"), (111, "b<|endof"), (112, "text|>")]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = []
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END], "<u4")
        want += [(i or 0, n, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes())) for n, at in enumerate(range(0, len(ids), 4096))]
    found = packing.pack(documents(rows), TOKENIZER).collect()
    assert sorted((r["doc_id"] or 0, *r[1:5]) for r in found) == sorted(want)
    ends = defaultdict(int)
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 4096
    assert packing.pack(documents([]), TOKENIZER).count() == 0


def test_words_are_tokenized_as_in_their_text():
    with open(TOKENIZER, "rb") as file:
        known = packing.KnownWords(packing.load_tokenizer(file.read()))
    parts = [*"aAsSTI09'.,%<=-\" \n\t\x1c", "é", "É", "×", "Σ", "İ", "\u0338", "\u0331", "\u0301", "€", "中", "\xa0", "'s", "'LL", "<|endoftext|>"]
    texts = ["".join(x) for x in np.random.default_rng(5).choice(parts, (5000, 9))] + ["", None]
    ids, begin = packing.token_ids(texts_of(pa.array(texts)), known)
    for i, text in enumerate(texts):
        want = known.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids[begin[i] : begin[i + 1]].tolist() == [*want, packing.END], ascii(text)


def test_plan_places_every_length_once():
    rng = np.random.default_rng(1)
    for _ in range(20):
        lengths = {int(n): int(c) for n, c in zip(rng.integers(1, 101, 30), rng.integers(1, 50, 30))}
        batches = packing.plan(lengths, capacity=100, groups=40)
        placed = defaultdict(int)
        for b in batches:
            assert b.room >= 0 and sum(p.length * p.each for p in b.places) == 100 - b.room
            for p in b.places:
                placed[p.length] += p.each * b.count
        assert placed == lengths
        rooms = []  # of sequences filled by plain best fit, the longest pieces first
        for length in sorted((n for n, c in lengths.items() for _ in range(c)), reverse=True):
            fitting = [r for r in rooms if r >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 100) - length)
        assert sum(b.count for b in batches) <= 1.05 * len(rooms) + 6


def test_pipeline(spark, documents, corpus, tmp_path):
    import corpus_pipeline

    documents(corpus).drop("key", "size", "row", "id").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() > 20 and packed.where("length > 4096 or doc_id in (100, 101, 103)").count() == 0


def test_tasks_tokenize_in_one_thread(documents, monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    monkeypatch.delenv("TOKENIZERS_PARALLELISM")
    monkeypatch.setattr(packing, "map_texts", lambda docs, function, schema: function)
    with open(TOKENIZER, "rb") as file:
        in_task = packing.pieces(documents([(1, "one")]), file.read())
    rows = pa.RecordBatch.from_pydict({"doc_id": [1], "row": [1], "text": ["one word"]})
    assert len(in_task(rows, texts_of(rows.column("text")))["length"]) == 1
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"
