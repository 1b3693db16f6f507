"""Find stretches of text that repeat with a period, by string synchronising sets.

A run is a longest stretch of words in which words one period apart are equal,
at least three periods long.  Short periods are found by comparing the text
with itself shifted.  For longer ones, at each scale of 8, 16, 32 ... words, a
synchronising set is chosen: places where the least hash of the fragments of
that length, in a window of as many places, stands at an end of the window.
Whether a place is chosen depends only on the two fragments from there on, so a run has
the same places in every period.  Two places a period apart, with equal text
behind them, propose that period, and the run is extended from there.

Fragments with a period of up to a third of their length have too few different
hashes to choose from.  They lie in runs of shorter periods, which are known by
then, and are left out of the choice.  With them left out, every run with a
period between 1.5 and 3 times the scale has two such places.

Texts of a slice are searched together, with a word of its own between them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import map_texts
from starforge.llm.words import Texts, mix, words_of

PERIODS = 3
LEAST = 24
#: The smallest scale; periods below 1.5 times this are found by shifting.
SCALE = 8
RUN = "struct<start: long, length: long, period: long>"
_NONE = np.iinfo(np.uint64).max


def _shifted(x: np.ndarray, period: int) -> list[tuple[int, int, int]]:
    """Runs of a short period as (start, end, period), from SCALE words on."""
    same = np.concatenate([[False], x[period:] == x[:-period], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, end = edges[::2], edges[1::2] + period
    long = end - start >= max(SCALE, PERIODS * period)
    return [(s, e, period) for s, e in zip(start[long].tolist(), end[long].tolist())]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _reach(x: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` that keeps the period."""
    end, size = at, 64
    while end + period < len(x):
        a = x[end : end + size]
        b = x[end + period : end + period + size]
        differs = np.flatnonzero(a[: len(b)] != b)
        if len(differs):
            end += int(differs[0])
            break
        end += len(b)
        size *= 2
    start, size = at, 64
    while start > 0:
        low = max(0, start - size)
        differs = np.flatnonzero(x[low:start] != x[low + period : start + period])
        if len(differs):
            start = low + int(differs[-1]) + 1
            break
        start = low
        size *= 2
    return start, end + period


def _proposed(x: np.ndarray, fragments: np.ndarray, doubled: np.ndarray, scale: int, known: dict) -> list[tuple[int, int, int]]:
    """Runs with periods between 1.5 and 3 times the scale."""
    inside = np.zeros(len(fragments) + 1, np.int64)
    for (start, end), period in known.items():
        if 3 * period <= scale <= end - start:
            inside[start] += 1
            inside[end - scale + 1] -= 1
    order = np.where(np.cumsum(inside)[:-1] > 0, _NONE, fragments)
    least = _least(order, scale + 1)[: len(doubled)]
    chosen = np.flatnonzero((least != _NONE) & ((least == order[: len(least)]) | (least == order[scale : scale + len(least)])))
    behind = doubled[chosen]
    places, periods = [], []
    ahead = 1
    while ahead < len(chosen):
        apart = chosen[ahead:] - chosen[:-ahead]
        if apart.min() >= PERIODS * scale:
            break
        fits = np.flatnonzero((behind[ahead:] == behind[:-ahead]) & (2 * apart >= 3 * scale) & (apart < 3 * scale))
        places.append(chosen[fits])
        periods.append(apart[fits])
        ahead += 1
    found = []
    if not places:
        return found
    places, periods = np.concatenate(places), np.concatenate(periods)
    for period in np.unique(periods).tolist():
        at = np.sort(places[periods == period])
        next_one = 0
        while next_one < len(at):
            start, end = _reach(x, int(at[next_one]), period)
            if end - start >= PERIODS * period:
                found.append((start, end, period))
            next_one = int(np.searchsorted(at, end - period, "right"))  # places before lie in the same stretch
    return found


def runs(x: np.ndarray, longest: int) -> np.ndarray:
    """All runs of at least LEAST words as rows of start, length and smallest period, in that order.

    ``x`` holds a hash for each word, and no run is longer than ``longest``.
    """
    known: dict[tuple[int, int], int] = {}

    def keep(found: list[tuple[int, int, int]]) -> None:
        for start, end, period in found:  # a run also has the multiples of its period
            known[start, end] = min(period, known.get((start, end), period))

    for period in range(1, min(3 * SCALE // 2, longest // PERIODS + 1)):
        keep(_shifted(x, period))
    scale, fragments = 1, x
    while 9 * scale <= 2 * longest:
        doubled = mix(fragments[:-scale] * np.uint64(0x9E3779B97F4A7C15) + mix(fragments[scale:]))
        if scale >= SCALE:
            keep(_proposed(x, fragments, doubled, scale, known))
        scale, fragments = 2 * scale, doubled
    rows = sorted((start, end - start, period) for (start, end), period in known.items() if end - start >= LEAST)
    return np.array(rows, np.int64).reshape(-1, 3)


def _search(batch: pa.RecordBatch, texts: Texts) -> dict:
    words = words_of(texts)
    count = np.diff(words.first)
    # a word of its own after each text keeps runs from crossing texts
    borders = mix(np.arange(1, len(count) + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    found = runs(np.insert(words.hash, words.first[1:], borders), int(count.max(initial=0)))
    begin = words.first[:-1] + np.arange(len(count))
    row = np.searchsorted(begin, found[:, 0], "right") - 1
    start = found[:, 0] - row  # without the borders
    steps = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(steps, start + found[:, 2], 1)
    np.add.at(steps, start + found[:, 1], -1)
    kept = np.cumsum(steps)[:-1] == 0
    data, first, last = texts.data.tobytes(), words.start.tolist(), words.end.tolist()
    out = []
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        out.append(b" ".join([data[first[i] : last[i]] for i in (np.flatnonzero(kept[lo:hi]) + lo).tolist()]))
    fields = [pa.array(start - words.first[row]), pa.array(found[:, 1]), pa.array(found[:, 2])]
    listed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row, np.arange(len(count) + 1)), pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return {"doc_id": batch.column("doc_id"), "runs": listed, "text": pa.array(out, pa.binary()).cast(pa.string())}


def collapsed(docs: DataFrame) -> DataFrame:
    """Each document's runs, and its text with only the first period of every run.

    ``docs`` has doc_id and text; other columns are ignored.  Every row gives a
    row of doc_id, runs (start, length and period in words, by start and
    period) and text, the words that stay joined by one space.  Null and empty
    texts have no words, and an empty text is returned for them.
    """
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), _search, f"doc_id long, runs array<{RUN}>, text string")


def strongest(runs: Column) -> Column:
    """Of an array of runs, the first with the most periods; null if there is none."""
    more = lambda x, best: x["length"] * best["period"] > best["length"] * x["period"]
    return F.aggregate(runs, F.lit(None).cast(RUN), lambda best, x: F.when(best.isNull() | more(x, best), x).otherwise(best))


def report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, the run with the most periods, and digests of all runs and of the text that stays."""
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    best = F.col("best")
    return (
        collapsed(docs).withColumn("best", strongest(F.col("runs")))
        .select("doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
                best["period"].alias("period"), F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
                F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256")))
