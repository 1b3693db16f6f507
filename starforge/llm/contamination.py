"""Find benchmark items in documents by winnowing.

Of every span of ten consecutive words, the run of four words with the least
hash is picked.  Equal spans have equal picks, so a document that holds a span of
an item shares a pick with it, and neighbouring spans mostly have the same one.
Picks that documents and items share are seeds.  Around each seed the document's
spans are built and compared with the items' as text, so hashes never decide.

Everything runs as DataFrame expressions.  Picks are found inside the array of a
text's words; only the picks become rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.frames import read, row_key, saved

SPAN = 10
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII characters other than digits and lower-case letters stand between words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A pick is one number: a hash above the place of its first word.
PLACE_BITS = 31


def _words(text: str) -> Column:
    """Words of a text after lower-casing A-Z; a null text has none."""
    whole = F.coalesce(F.col(text), F.lit(""))
    # lower() is the faster way, but changes other letters too
    lower = F.when(F.octet_length(whole) == F.length(whole), F.lower(whole)).otherwise(F.translate(whole, UPPER, UPPER.lower()))
    return F.array_remove(F.split(lower, BETWEEN), "")


def _run(span: int) -> int:
    """Words of the runs that are compared to pick one of a span: a power of two, so few steps build their hashes."""
    return 1 << max(0, span.bit_length() - 2)


def _over(rows: DataFrame, column: str, width: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Combine every ``width`` neighbours of an array, doubling the width; the last width - 1 values are incomplete.

    Each step is a projection of its own, so Spark computes each array once.
    """
    done = 1
    while done < width:
        step = min(done, width - done)
        rest = F.slice(column, step + 1, F.greatest(F.size(column), F.lit(1)))
        rows = rows.withColumn(column, F.zip_with(F.col(column), rest, combine))
        done += step
    return rows


def _picks(texts: DataFrame, spans: list[int]) -> DataFrame:
    """Add n_words and the different picks of each text's spans, for each length in ``spans``."""
    rows = (
        texts.withColumn("words", _words("text")).drop("text")
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).drop("words"))
    found = []
    for span in spans:
        name = f"picks_{span}"
        found.append(name)
        rows = _over(rows.withColumn(name, F.col("hashes")), name, _run(span), lambda a, b: F.xxhash64(a, b))
        placed = F.transform(name, lambda h, place: F.shiftleft(h, PLACE_BITS).bitwiseOR(place.cast("long")))
        rows = _over(rows.withColumn(name, placed), name, span - _run(span) + 1, lambda a, b: F.least(a, b))
        whole = F.greatest(F.col("n_words") - span + 1, F.lit(0)).cast("int")
        rows = rows.withColumn(name, F.array_distinct(F.slice(name, 1, whole)))
    every = F.concat(F.array().cast("array<long>"), *found)
    return rows.withColumn("picks", F.array_distinct(every) if len(found) > 1 else every).drop("hashes", *found)


def _hash(pick: str) -> Column:
    return F.shiftrightunsigned(pick, PLACE_BITS)


def overlaps(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """Words of each document that lie in a span of an item, and the items concerned.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  An item of fewer than ``span`` words counts as one span of all its words.
    Null and empty texts have no words and hit nothing.  Every row of ``docs``,
    repeated ones too, gives a row of doc_id, n_words, n_hit and items, the
    sorted ids of the items found (as text, null ids left out).

    An item's spans may stand in very many documents.  Joins on spans have them
    once per item on one side; where that side is too large to be broadcast,
    adaptive execution splits a span's documents over tasks.
    """
    items = items.select(F.col("item_id").cast("string").alias("item"), "text").distinct()
    sized = items.withColumn("words", _words("text")).withColumn("span", F.least(F.size("words"), F.lit(span))).where("span > 0")
    spans = sorted(r["span"] for r in sized.select("span").distinct().collect())  # at most ``span`` numbers

    texts = docs.select("doc_id", row_key().alias("key"), "text")
    # besides its picks, each document has one row that finds nothing and keeps its number of words
    picks = _picks(texts, spans).select(
        "doc_id", "key", "n_words", F.explode(F.concat(F.array(F.lit(None).cast("long")), F.col("picks"))).alias("pick"))
    by_span = [
        _picks(sized.where(F.col("span") == s).select("text"), [s])
        .select(F.explode("picks").alias("pick")).select(_hash("pick").alias("hash"), F.lit(s).alias("span"))
        for s in spans
    ]
    if not by_span:
        return docs.select("doc_id", F.size(_words("text")).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                           F.array().cast("array<string>").alias("items"))
    known = by_span[0]
    for more in by_span[1:]:
        known = known.unionByName(more)
    hash_or_row = F.coalesce(_hash("pick"), -F.abs(F.col("key.hash")) - 1)  # documents' own rows are spread, and match nothing
    seeds = saved(
        picks.withColumn("hash", hash_or_row).join(known.distinct(), "hash", "left").where("span is not null or pick is null")
        .select("doc_id", "key", "n_words", "span", F.col("pick").bitwiseAND((1 << PLACE_BITS) - 1).cast("int").alias("place")))

    before_seed = F.element_at(F.lit([s - _run(s) for s in range(1, span + 1)]), F.col("span"))  # words of a span before its pick, at most
    around = (
        seeds.where("span is not null")
        .groupBy("key").agg(F.collect_set(F.struct("span", "place", before_seed.alias("before"))).alias("seeds")))

    def spans_at(seed: Column) -> Column:
        starts = F.sequence(F.greatest(seed["place"] - seed["before"], F.lit(0)), seed["place"])
        return F.transform(starts, lambda s: F.struct(s.alias("start"), seed["span"].alias("span")))

    extended = (
        texts.select("key", "text").join(around, "key")
        .select("key", _words("text").alias("words"), F.array_distinct(F.flatten(F.transform("seeds", spans_at))).alias("at"))
        .select("key", F.explode(F.transform(
            "at", lambda x: F.struct(x["start"].alias("start"), F.array_join(F.slice("words", x["start"] + 1, x["span"]), " ").alias("words")))).alias("x"))
        .select("key", "x.start", "x.words"))
    wanted = (
        sized.select("item", "span", "words", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("span") + 1)).alias("at"))
        .select("item", "span", F.array_join(F.slice("words", F.col("at"), F.col("span")), " ").alias("words")).distinct())
    covered = F.aggregate(
        F.sort_array("places"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda done, x: F.struct(
            (done["n"] + F.greatest(x["end"] - F.greatest(x["start"], done["to"]), F.lit(0))).alias("n"),
            F.greatest(x["end"], done["to"]).alias("to")),
        lambda done: done["n"].cast("long"))
    hits = (
        extended.join(wanted, "words")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", (F.col("start") + F.col("span")).alias("end"))).alias("places"), F.collect_set("item").alias("items"))
        .select("key", covered.alias("n_hit"), F.sort_array("items").alias("items")))
    return (
        seeds.where("span is null").join(hits, "key", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark items, and a digest of these items."""
    return overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
