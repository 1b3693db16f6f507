"""Find secrets in texts, and link the parts of credentials that stand apart.

Strong patterns (a named assignment, an access key id, a long hexadecimal
string) are secrets by themselves.  Weak ones are not: a random-looking string
or a login name is reported only when a complementary part stands within
``reach`` characters.  For that, the parts of a document are joined on
overlapping stretches of text, so the work follows the number of parts.  A
complement stands before a weak part's start or after its end, so these two
places find it, however long the part is.

All positions count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.frames import read, row_key, saved

#: kind: pattern, the group whose length counts, the least length
STRONG = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
WEAK = {
    "value": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}+={0,2}", 0, 20),
    "login": (r"""(?i)\b(?:user(?:_?name|_?id)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", 0, 3),
    "endpoint": (r"(?i)\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]{4,}", 0, 4),
}
KINDS = [*STRONG, *WEAK]
#: A weak part is reported if one of these kinds stands near it; endpoints never are.
COMPLEMENTS = {"value": ("access", "login", "endpoint"), "login": ("value", "assign")}
REACH = 300
#: Every hexadecimal match of the least length has such a run; a cheap test before the exact patterns.
_TESTS = STRONG | {"hex": (r"[0-9a-f]{32}", 0, 32)} | WEAK


def _lengths(text: Column, kind: str) -> Column:
    """Per match of a pattern: characters before it since the last match, its own, and those that count."""
    pattern, group, _ = (STRONG | WEAK)[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    rows = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), counted.alias("counted")),
        lambda x: F.struct(
            F.lit(kind).alias("kind"),
            F.length(x["gap"]).alias("gap"),
            F.length(x["whole"]).alias("length"),
            F.length(x["counted"]).alias("counted"),
        ),
    )
    return F.when(text.rlike(_TESTS[kind][0]), rows)


def spans(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Secrets of each document as rows of key, kind, start and end.

    ``docs`` has doc_id and text; other columns are ignored.  Documents without
    a secret, null and empty texts have no rows; repeated rows share one key.
    """
    found = (
        docs.select(row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
        .select("key", F.filter(F.array(*[_lengths(F.col("text"), k) for k in KINDS]), lambda x: x.isNotNull()).alias("parts"))
        .where(F.size("parts") > 0)
        .groupBy("key")
        .agg(F.first("parts").alias("parts"))
        .select("key", F.explode("parts").alias("part"))
        .select("key", F.posexplode("part").alias("at", "part"))
        .select("key", "at", "part.*")
    )
    running = Window.partitionBy("key", "kind").orderBy("at")
    least = F.create_map(*[F.lit(x) for k, (_, _, n) in (STRONG | WEAK).items() for x in (k, n)])
    end = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(running)
    parts = saved(
        found.withColumn("end", end)
        .where(F.col("counted") >= least[F.col("kind")])
        .select("key", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    )
    scope = lambda column: F.floor(F.col(column) / reach)
    near = [scope("start") - 1, scope("end") + 1]
    linked = None
    for kind, others in COMPLEMENTS.items():
        weak = parts.where(F.col("kind") == kind).withColumn("scope", F.explode(F.array_distinct(F.array(scope("start"), scope("end")))))
        other = parts.where(F.col("kind").isin(*others)).select(
            F.col("key").alias("other_key"), F.col("start").alias("other_start"), F.col("end").alias("other_end"),
            F.explode(F.sequence(*near)).alias("other_scope"))
        apart = F.greatest(F.col("other_start") - F.col("end"), F.col("start") - F.col("other_end"))
        joined = weak.join(
            other,
            (F.col("key") == F.col("other_key")) & (F.col("scope") == F.col("other_scope")) & apart.between(0, reach),
            "left_semi",
        ).drop("scope").distinct()
        linked = joined if linked is None else linked.unionByName(joined)
    return parts.where(F.col("kind").isin(*STRONG)).unionByName(linked)


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(docs: DataFrame, mark: str = "[SECRET]", reach: int = REACH) -> DataFrame:
    """The rows of ``docs`` with every secret in their text replaced by ``mark``.

    Overlapping secrets are replaced together.  Columns stay; n_chars, if there
    is one, is the new length.
    """
    before = Window.partitionBy("key").orderBy("start", "end")
    until = F.coalesce(F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = (
        spans(docs, reach)
        .withColumn("from", until)
        .withColumn("last", F.max("end").over(Window.partitionBy("key")))
        .groupBy("key", "last")
        .agg(F.sort_array(F.collect_list(F.when(F.col("start") >= F.col("from"), F.struct("from", "start")))).alias("kept"))
        .select(F.col("key").alias("__key"), F.col("last").alias("__last"), F.col("kept").alias("__kept"))
    )
    text = F.col("text")
    pieces = F.transform("__kept", lambda x: F.substring(text, x["from"].cast("int") + 1, (x["start"] - x["from"]).cast("int")))
    rest = F.substring(text, F.col("__last").cast("int") + 1, F.length(text))
    clean = F.when(F.col("__kept").isNull(), text).otherwise(F.array_join(F.concat(pieces, F.array(rest)), mark))
    out = docs.withColumn("__key", row_key()).join(cuts, "__key", "left").withColumn("text", clean)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("__kept").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return out.select(*docs.columns)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the strong kinds, a digest of their spans, and all spans."""
    docs = read(spark, folder, "documents")
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    found = (
        spans(docs)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("found"))
    )
    everything = F.coalesce("found", F.array().cast(found.schema["found"].dataType))
    count = lambda kind: F.size(F.filter("all", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    strong = F.filter("all", lambda x: x["kind"].isin(*STRONG))
    return (
        docs.select("doc_id", row_key().alias("key"))
        .join(found, "key", "left")
        .select("doc_id", everything.alias("all"))
        .select("doc_id", *[count(k) for k in STRONG], F.sha2(_listed(strong), 256).alias("base_sha256"),
                _listed(F.col("all")).alias("spans"))
    )
