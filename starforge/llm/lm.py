"""Score texts with a class-based bigram language model.

A word's probability is that of its class after the class before it, times that
of the word within its class.  Exchange clustering finds the classes: each of
the ``CORE`` most frequent words moves to the class that makes the corpus
likeliest, until few words move.  The next words, up to ``CLASSED``, then join
the class that fits the classes around them best, and after them all other
words of the training texts do the same.  Unseen words share a class of their
own, and so does the end of a text.

All counts cover all training texts.  Only tables of bounded size go through
the driver: the ``FREQUENT`` most frequent words, and counts between classes or
the words up to ``CLASSED``.  Counts and classes of rarer words, of which there
may be any number, are found in tasks and joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.frames import map_texts, read, saved
from starforge.llm.words import Texts, chunks, texts_of, words_of

CORE = 1024
CLASSED = 8192
FREQUENT = 1 << 17
CLASSES = 48
SWEEPS = 8
FOLDS = 10
#: Stands for the end of a text among the word hashes.
END = np.uint64(0x5BD1E995)
#: Classes of the end of a text and of unseen words, which also holds words until they get their class.
ENDS, REST = CLASSES, CLASSES + 1
#: Stands for the class of a rare token until it is joined.
RARE = 127
#: Words whose classes are chosen at a time.
CHOSEN = 512
#: Occurrences of words that a task gathers before it hands them on, sorted by word.
GATHERED = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Tokens(NamedTuple):
    """Word hashes of all texts, each text followed by END; text r owns first[r] up to first[r + 1]."""

    hash: np.ndarray
    first: np.ndarray


def tokens_of(texts: Texts) -> Tokens:
    """Tokens in lower case (A to Z only)."""
    words = words_of(Texts(_LOWER[texts.data], texts.offsets))
    rows = len(texts.offsets) - 1
    hashes = np.full(len(words.hash) + rows, END)
    hashes[np.arange(len(words.hash)) + words.row] = words.hash
    return Tokens(hashes, words.first + np.arange(rows + 1))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning, by a checksum of its id; a null id never is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


class Lexicon:
    """Numbers from 0 for the frequent words, most frequent first; all others get the count of words."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes)
        self.sorted = hashes[self.order]

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.sorted):
            return np.zeros(len(hashes), np.int64)
        unique, which = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.sorted, unique), len(self.sorted) - 1)
        return np.where(self.sorted[at] == unique, self.order[at], len(self.sorted))[which]


def tally(docs: DataFrame, codes: Callable[[Tokens], np.ndarray], size: int) -> np.ndarray:
    """How often each code from 0 to ``size`` - 1 occurs in all texts; each task sends its sums once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for rows in chunks(batch, "text"):
                total += np.bincount(codes(tokens_of(texts_of(rows.column("text")))), minlength=size)
        code = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(total[code])], ["code", "n"])

    found = docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[found.column("code").to_numpy()] = found.column("n").to_numpy()
    return out


def _h(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _gains(between: np.ndarray, before: np.ndarray, after: np.ndarray, itself: float) -> np.ndarray:
    """Change of the log likelihood if a word joins each class.

    ``between`` has the counts between classes without the word, ``before`` and
    ``after`` the word's own counts with the classes on either side.
    """
    into = _h(between + before[:, None]) - _h(between)
    out = _h(between + after[None, :]) - _h(between)
    diagonal = np.diag(between)
    same = _h(diagonal + before + after + itself) - _h(diagonal)
    rows, columns = between.sum(1), between.sum(0)
    return (into.sum(0) - np.diag(into) + out.sum(1) - np.diag(out) + same
            - _h(rows + after.sum() + itself) + _h(rows) - _h(columns + before.sum() + itself) + _h(columns))[:CLASSES]


def exchange(pairs: np.ndarray, fixed: dict[int, int], sweeps: int = SWEEPS) -> tuple[np.ndarray, np.ndarray]:
    """Classes of words from the counts of adjacent words; returns them and the counts between classes."""
    words = len(pairs)
    label = np.arange(words) % CLASSES
    for word, its in fixed.items():
        label[word] = its
    member = np.eye(CLASSES + 2)[label]
    between = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for word in range(words):
            if word in fixed:
                continue
            itself, old = pairs[word, word], label[word]
            member[word] = 0
            before, after = pairs[:, word] @ member, pairs[word] @ member
            between[:, old] -= before
            between[old] -= after
            between[old, old] -= itself
            new = int(np.argmax(_gains(between, before, after, itself)))
            between[:, new] += before
            between[new] += after
            between[new, new] += itself
            member[word, new], label[word] = 1, new
            moved += new != old
        if moved <= words // 200:
            break
    return label, between


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token (word, a hash) occurs in the texts."""

    def count(_: pa.RecordBatch, texts: Texts) -> dict:
        word, n = np.unique(tokens_of(texts).hash, return_counts=True)
        return {"word": word.view(np.int64), "n": n}

    return map_texts(docs.select("text"), count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """The most frequent words, their counts, and the least count from which a word is among them."""
    level = F.floor(F.log2("n") * 16)
    words, least = 0, 1 << 62
    for row in counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("n")).orderBy(F.desc("level")).collect():
        words += row["words"]
        if words > FREQUENT:
            break
        least = row["n"]
    found = counts.where(F.col("n") >= least).toArrow()
    word, n = found.column("word").to_numpy().view(np.uint64), found.column("n").to_numpy()
    order = np.lexsort((word, -n))
    return word[order], n[order], least


def _adjacent(tokens: Tokens, codes: np.ndarray, start: int) -> np.ndarray:
    """The code before each token; ``start`` at the beginning of a text."""
    before = np.append(start, codes[:-1])
    before[tokens.first[:-1]] = start
    return before


def word_classes(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """The class of each word up to ``CLASSED``; REST for later ones, and for all other words last."""
    core, classed = min(CORE, len(words)), min(CLASSED, len(words))
    lexicon = Lexicon(words[:classed])
    end = int(np.flatnonzero(words[:core] == END)[0]) if (words[:core] == END).any() else core

    def near(tokens: Tokens) -> np.ndarray:
        code = np.minimum(lexicon(tokens.hash), core)
        return _adjacent(tokens, code, end) * (core + 1) + code

    pairs = tally(docs, near, (core + 1) ** 2).reshape(core + 1, core + 1).astype(float)
    label, between = exchange(pairs, {core: REST} | ({end: ENDS} if end < core else {}))
    out = np.full(len(words) + 1, REST)
    out[:core] = label[:core]
    out[np.flatnonzero(words == END)] = ENDS
    if classed == core:
        return out
    later, kinds = classed - core, CLASSES + 2
    known = np.append(out[:core], np.full(classed - core + 1, REST))

    def around(tokens: Tokens) -> np.ndarray:
        code = lexicon(tokens.hash)
        kind = known[code]
        before = _adjacent(tokens, kind, ENDS)
        after = np.append(kind[1:], ENDS)
        mine = (code >= core) & (code < classed)
        at = (code[mine] - core) * kinds
        return np.concatenate([at + before[mine], later * kinds + at + after[mine]])

    before, after = tally(docs, around, 2 * later * kinds).reshape(2, later, kinds).astype(float)
    for word in range(later):
        if out[core + word] != ENDS:
            out[core + word] = np.argmax(_gains(between, before[word], after[word], 0.0))
    return out


def best_classes(between: np.ndarray, first: np.ndarray, near: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The class that makes the corpus likeliest for each of some words.

    Word w stands ``n`` times next to the classes ``near`` from first[w] up to
    first[w + 1]: before it, or after it if the number of classes is added.
    """
    size, words = len(between), len(first) - 1
    beside = np.concatenate([between, between.T])[:, :CLASSES]
    pair, which = np.unique(n * len(beside) + near, return_inverse=True)  # few differ, as most words are rare
    times, its = np.divmod(pair, len(beside))
    gains = (_h(beside[its] + times[:, None]) - _h(beside[its]))[which]
    same = np.flatnonzero(near % size < CLASSES)
    gains[same, near[same] % size] = 0
    around = np.zeros((words, 2, size))
    around.reshape(words, -1)[np.repeat(np.arange(words), np.diff(first)), near] = n
    count = around[:, 0].sum(1, keepdims=True)
    diagonal, rows, columns = (x[:CLASSES] for x in (np.diag(between), between.sum(1), between.sum(0)))
    total = (np.add.reduceat(gains, first[:-1]) + _h(diagonal + around.sum(1)[:, :CLASSES]) - _h(diagonal)
             - _h(rows + count) + _h(rows) - _h(columns + count) + _h(columns))
    return np.argmax(total, 1)


def _by_word(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row for each word, with the classes beside all its occurrences as characters."""
    word, near = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(word, kind="stable")
    word = word[order]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    offsets = near.shape[1] * np.append(first, len(word))
    characters = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(near[order].tobytes())]
    return pa.RecordBatch.from_arrays(
        [pa.array(word[first].view(np.int64)), pa.Array.from_buffers(pa.string(), len(first), characters)], ["word", "near"])


def _summed(batches: Iterator[pa.RecordBatch], kinds: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Words with the counts of the classes beside them, from rows sorted by word.

    Yields words, where each begins in the counts, and the counts as classes
    and numbers.  Of a word whose rows go on in the next batch only the sums
    are kept, at most one for each class.
    """
    word, near, n = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        texts = texts_of(batch.column("near"))
        word = np.append(word, np.repeat(batch.column("word").to_numpy(), np.diff(texts.offsets)))
        if not len(word):
            continue
        owner = np.cumsum(np.append(False, word[1:] != word[:-1]))
        pair, at, which = np.unique(owner * kinds + np.append(near, texts.data), return_index=True, return_inverse=True)
        n = np.bincount(which, np.append(n, np.ones(len(texts.data)))).astype(np.int64)
        word, near = word[at], pair % kinds
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        last = first[-1]
        if last:
            yield word[first[:-1]], first, near[:last], n[:last]
        word, near, n = word[last:], near[last:], n[last:]
    if len(word):
        yield word[:1], np.array([0, len(word)]), near, n


def other_classes(docs: DataFrame, words: np.ndarray, kinds: np.ndarray) -> DataFrame:
    """Count and class of every word of the texts that is not among ``words``, whose classes are ``kinds``."""
    lexicon, known, size = Lexicon(words), np.append(kinds, REST), CLASSES + 2

    def follow(tokens: Tokens) -> np.ndarray:
        kind = known[lexicon(tokens.hash)]
        return _adjacent(tokens, kind, ENDS) * size + kind

    between = tally(docs, follow, size * size).reshape(size, size).astype(float)

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size_found = [], 0
        for batch in batches:
            for rows in chunks(batch, "text"):
                tokens = tokens_of(texts_of(rows.column("text")))
                code = lexicon(tokens.hash)
                kind, mine = known[code], code == len(words)
                beside = np.stack([_adjacent(tokens, kind, ENDS)[mine], size + np.append(kind[1:], ENDS)[mine]], 1)
                found.append((tokens.hash[mine], beside.astype(np.uint8)))
                size_found += len(beside)
                if size_found >= GATHERED:
                    yield _by_word(found)
                    found, size_found = [], 0
        if size_found:
            yield _by_word(found)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words_, first, near, n in _summed(batches, 2 * size):
            for at in range(0, len(words_), CHOSEN):
                word, ends = words_[at : at + CHOSEN], first[at : at + CHOSEN + 1]
                here, ends = slice(ends[0], ends[-1]), ends - ends[0]
                kind = np.where(word.view(np.uint64) == END, ENDS, best_classes(between, ends, near[here], n[here]))
                count = np.add.reduceat(np.where(near[here] < size, n[here], 0), ends[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(count), pa.array(kind)], ["word", "n", "kind"])

    return (
        docs.select("text").mapInArrow(around, "word long, near string")
        .repartition("word").sortWithinPartitions("word")
        .mapInArrow(choose, "word long, n long, kind long")
    )


def coded(docs: DataFrame, words: np.ndarray, n: np.ndarray, kinds: np.ndarray, rare: DataFrame) -> DataFrame:
    """Every text as the classes of its tokens.

    ``n`` and ``kinds`` are those of ``words``; ``rare`` has word, n and kind of
    all others.  Returns doc_id, learned, n_known, seen (the sum of the
    logarithms of the tokens' counts) and kinds (a character for each token,
    whose code is its class).
    """
    lexicon, codes, weight = Lexicon(words), np.append(kinds, RARE).astype(np.uint8), np.append(np.log10(n + 0.1), 0.0)

    def code_texts(batch: pa.RecordBatch, texts: Texts) -> dict:
        tokens = tokens_of(texts)
        code = lexicon(tokens.hash)
        rare = code == len(words)
        sums = lambda x: np.add.reduceat(x, tokens.first[:-1])
        offsets = np.append(0, np.cumsum(sums(rare.astype(np.int64))))
        characters = [None, pa.py_buffer(tokens.first.astype(np.int32)), pa.py_buffer(codes[code])]
        return {"doc_id": batch.column("doc_id"), "learned": batch.column("learned"),
                "n_known": sums((~rare).astype(np.int64)), "seen": sums(weight[code]),
                "kinds": pa.Array.from_buffers(pa.string(), batch.num_rows, characters),
                "rare": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens.hash[rare].view(np.int64)))}

    def fill(batch: pa.RecordBatch, texts: Texts) -> dict:
        kind = texts.data.copy()
        kind[kind == RARE] = batch.column("rare_kinds").flatten().to_numpy()
        characters = [None, pa.py_buffer(texts.offsets.astype(np.int32)), pa.py_buffer(kind)]
        return {c: batch.column(c) for c in ("doc_id", "learned", "n_known", "seen")} | {
            "kinds": pa.Array.from_buffers(pa.string(), batch.num_rows, characters)}

    schema = "doc_id long, learned boolean, n_known long, seen double, kinds string"
    texts = saved(map_texts(docs, code_texts, schema + ", rare array<long>")
                  .withColumn("at", F.monotonically_increasing_id()))
    found = (
        texts.select("at", F.posexplode("rare").alias("place", "word"))
        .join(rare, "word", "left")
        .groupBy("at").agg(
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more"), F.count("n").alias("known"),
            F.sort_array(F.collect_list(F.struct("place", F.coalesce("kind", F.lit(REST)).alias("kind")))).alias("found"))
    )
    whole = texts.join(found, "at", "left").select(
        "doc_id", "learned", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("seen") + F.coalesce("more", F.lit(0.0))).alias("seen"), "kinds", F.col("found.kind").alias("rare_kinds"))
    return map_texts(whole, fill, schema, "kinds")


def _moves(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The class before each token of coded texts, and its own."""
    kind = texts.data.astype(np.int64)
    return _adjacent(Tokens(kind, texts.offsets), kind, ENDS), kind


def score(docs: DataFrame, learned: Column) -> DataFrame:
    """Log10 probability of every text under the class model and under single-word counts.

    ``docs`` has doc_id and text; the model is learned from the rows for which
    ``learned`` is true.  Returns doc_id, learned, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score and score.  A null or empty
    text is one end token.  Repeated rows are scored each.  Without training
    texts every token is unknown.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    training = docs.where("learned")
    counts = saved(word_counts(training))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    words, n, least = _frequent(counts)
    kinds = word_classes(training, words)[:-1]
    others = saved(other_classes(training, words[:CLASSED], kinds[:CLASSED]))
    later = others.where(F.col("n") >= least).toArrow()
    kinds[Lexicon(words)(later.column("word").to_numpy().view(np.uint64))] = later.column("kind").to_numpy()
    rare, size = others.where(F.col("n") < least), CLASSES + 2
    members = np.bincount(kinds, minlength=size)
    for row in rare.groupBy("kind").count().collect():
        members[row["kind"]] += row["count"]
    members[REST] += 1

    def follow(_: pa.RecordBatch, texts: Texts) -> dict:
        before, kind = _moves(texts)
        code, times = np.unique(before * size + kind, return_counts=True)
        return {"code": code, "n": times}

    texts = saved(coded(docs, words, n, kinds, rare))
    found = (map_texts(texts.where("learned").select("kinds"), follow, "code long, n long", "kinds")
             .groupBy("code").agg(F.sum("n").alias("n")).toArrow())
    moves = np.zeros(size * size, np.int64)
    moves[found.column("code").to_numpy()] = found.column("n").to_numpy()
    moves = moves.reshape(size, size)
    move = np.log10((moves + 0.1) / (moves.sum(1, keepdims=True) + 0.1 * size))
    emit = -np.log10(np.maximum(moves.sum(0) + 0.1 * members, 0.1))  # by the tokens of each class
    base = -np.log10(total + 0.1 * (distinct + 1))

    def measure(batch: pa.RecordBatch, texts: Texts) -> dict:
        before, kind = _moves(texts)
        length, seen = np.diff(texts.offsets), batch.column("seen").to_numpy()
        return {"doc_id": batch.column("doc_id"), "learned": batch.column("learned"), "n_tokens": length, "n_known": batch.column("n_known"),
                "train_tokens": np.full(len(length), total), "base_score": seen + length * base,
                "score": seen + np.add.reduceat(move[before, kind] + emit[kind], texts.offsets[:-1])}

    schema = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return map_texts(texts, measure, schema, "kinds")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a model of the documents outside the held-out fold."""
    scored = score(read(spark, folder, "documents"), ~held_out())
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
