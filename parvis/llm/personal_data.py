"""Personal data in texts: known formats, and identifiers that stand where those stand.

E-mail addresses, IP addresses, card and phone numbers are found by their format.
With long hexadecimal keys they seed a bootstrapped search for identifiers of other
formats: the word before an identifier, with few signs between, is a pattern, and
patterns and identifiers form a graph. A pattern
is as reliable as the share of its uses that a likely identifier follows, an
identifier as likely as its patterns make it; both are scored in turn over all
documents. Numbers and keys behind reliable patterns ("Passport: 12 345 678") are found too.

Everything is Spark SQL functions. Spark has no function for the places of
matches, so they come from the lengths of the text between them. The expressions
are written so that Java's matcher neither backtracks over long runs nor recurses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parvis.llm.tables import written

#: Per kind: what a text must hold at all, and the format.
FORMATS = {
    "email": ("@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){15}", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: What may be an identifier of another format, with six digits or more: up to four letters and groups of digits, or letters and digits in any order.
CANDIDATE = r"(?<![0-9A-Za-z])(?:[A-Za-z]{0,4}+[0-9]++(?:[\x20./-]?[0-9]++)*+(?![0-9A-Za-z])|[0-9A-Za-z]{16,}+|[A-Za-z]{0,4}+[0-9]++(?:[\x20./-]?[0-9]++)*+)"
#: Of these, keys are seeds too.
KEY = "^[0-9A-Fa-f]{32,}$"
#: The word before an identifier.
BEFORE = r"(\p{L}+)[^\p{L}\p{N}]{0,5}$"
OTHER = "identifier"
ROUNDS = 3
RELIABLE = 0.5
#: Different seeds that a pattern must have preceded.
MIN_SEEDS = 3
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    n = F.length(_digits(text))
    return {
        "email": F.lit(True),
        "ip": text.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.when(n.between(16, 19), _luhn(_digits(text))).otherwise(False),
        "phone": n.between(8, 15),
        OTHER: n >= 6,
    }[kind]


def _matches(text: Column, kind: str, needs: str, pattern: str) -> Column:
    """Valid matches of a pattern: array of (kind, start, end, text), in code points."""
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,text:string>>").alias("out"))

    # Lists are built in blocks, since adding to a list copies it.
    block = 256

    def step(s: Column, x: Column) -> Column:
        at = s["at"] + x["gap"]
        end = at + F.length(x["match"])
        return F.struct(end.alias("at"), F.concat(s["out"], F.array(F.struct(
            F.lit(kind).alias("kind"), at.alias("start"), end.alias("end"), x["match"].alias("text")))).alias("out"))

    def add(s: Column, part: Column) -> Column:
        return F.aggregate(part, F.struct(s["at"].alias("at"), start["out"].alias("out")), step,
                           lambda t: F.struct(t["at"].alias("at"), F.concat(s["out"], t["out"]).alias("out")))

    # An array of the one list names it, so that it is made once and not for every block.
    spans = F.transform(F.array(F.filter(found, lambda x: x["match"].isNotNull())), lambda all: F.aggregate(
        F.sequence(F.lit(1), F.size(all) + 1, F.lit(block)), start, lambda s, i: add(s, F.slice(all, i, block)), lambda s: s["out"]))[0]
    return F.when(text.rlike(needs), F.filter(spans, lambda x: _valid(kind, x["text"]))).otherwise(start["out"])


def _mentions(docs: DataFrame) -> DataFrame:
    """id, key (of id and text), base: spans of known formats, other: candidates beside them, with the word before each."""
    text = F.coalesce("text", F.lit(""))
    d = docs.select("id", text.alias("text"), F.xxhash64("id", text).alias("key"))
    base = F.concat(*[_matches(F.col("text"), kind, *f) for kind, f in FORMATS.items()])
    d = d.withColumn("base", base).withColumn("other", _matches(F.col("text"), OTHER, "[0-9]", CANDIDATE))
    free = F.filter("other", lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))

    def before(x: Column) -> Column:
        left = F.substring(F.col("text"), F.greatest(x["start"] - 39, F.lit(1)), F.least(x["start"], F.lit(40)))
        return F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["text"].alias("text"),
                        F.lower(F.regexp_extract(left, BEFORE, 1)).alias("pattern"))

    return d.select("id", "key", F.transform("base", before).alias("base"), F.transform(free, before).alias("other"))


def reliable_patterns(edges: DataFrame, uses: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Patterns that mostly precede identifiers: ``pattern`` and its ``reliability``.

    ``edges``: pattern, text, seed (whether the format is known), n; ``uses``:
    pattern, uses (how often the word occurs in all documents).
    """
    scored = edges.withColumn("likely", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.sum(F.col("n") * F.col("likely")).alias("hits"), F.count_if("seed").alias("seeds")).join(
            uses, "pattern").where(F.col("seeds") >= MIN_SEEDS).select(
            "pattern", F.least(F.lit(1.0), F.col("hits") / F.col("uses")).alias("reliability"))
        unlikely = edges.join(patterns, "pattern").groupBy("text").agg(
            F.exp(F.sum(F.log(F.greatest(1 - F.col("reliability"), F.lit(1e-9))))).alias("unlikely"))
        scored = edges.join(unlikely, "text", "left").withColumn(
            "likely", F.when(F.col("seed"), 1.0).otherwise(1 - F.coalesce("unlikely", F.lit(1.0))))
    return patterns.where(F.col("reliability") >= RELIABLE)


def personal_data(docs: DataFrame) -> DataFrame:
    """id, base and found (arrays of kind, start, end, text, pattern) for every row of ``docs`` (id, text).

    ``base`` holds the known formats by kind and start, ``found`` the identifiers
    that reliable patterns add. Null texts are empty.
    """
    mentions = written(_mentions(docs), "personal-data")
    flat = mentions.select(F.explode(F.concat("base", "other")).alias("m")).where("m.pattern != ''")
    seed = (F.col("m.kind") != OTHER) | F.col("m.text").rlike(KEY)
    edges = written(flat.groupBy("m.pattern", "m.text", seed.alias("seed")).agg(F.count("*").alias("n")), "patterns")
    # How often each word occurs at all, also in documents without anything like an identifier. They are counted
    # and written before the join, which Spark would otherwise do first, for every single word.
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("pattern"))
    uses = written(words.groupBy("pattern").agg(F.count("*").alias("uses")), "word-uses").join(
        edges.where("seed").select("pattern").distinct(), "pattern", "left_semi")
    good = reliable_patterns(edges, uses)
    added = mentions.select("key", F.explode("other").alias("m")).join(
        good.select(F.col("pattern").alias("_p")), F.col("m.pattern") == F.col("_p")).groupBy("key").agg(
        F.array_sort(F.collect_set("m")).alias("found"))
    return mentions.join(added, "key", "left").select("id", "base", F.coalesce("found", F.slice("other", 1, 0)).alias("found"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_personal_data(spark, sf_dir: str) -> DataFrame:
    """Where each document holds personal data, for masking it before training."""
    found = personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text"))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_place = F.array_sort("found", lambda a, b: a["start"] - b["start"])
    return found.select(F.col("id").alias("doc_id"), *[count(k) for k in FORMATS], F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", by_place)).alias("spans"))
