"""Find personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find what is well formed. These finds are the seeds for a second search: the
words in front of them ("call me at") become lexical patterns, patterns and the identifiers
behind them form a graph that is scored in rounds, and an identifier of any form behind a
pattern of high confidence is found too. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropsignal.llm.tables import stored

# All repetitions are possessive where nothing behind them could make them give back, and a
# match starts only where its first run does, so that very long runs take linear time.
_NUMBER = r"[0-9](?:[\x20-]?+[0-9])++"
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": _NUMBER,
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)

# What may be an identifier: digits in groups, or any word with a digit or an @ in it.
CANDIDATE = (
    r"(?<!\S)(?:[+(]?[0-9][0-9().+-]*+(?:\x20\(?[0-9][0-9().+-]*+)*+(?![^\s.,;:!?])"
    r"|(?=[^\s0-9@]*+[0-9@])\S++)"
)
MIN_DIGITS = 5  # a candidate without an @ has at least so many
PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&"
CONTEXT_CHARS = 40  # the one or two words in front are taken from so many characters

ROUNDS = 3
CONFIDENT = 0.7  # least share of known identifiers behind a pattern that finds new ones
DOUBT = 1  # identifiers of no kind that every pattern is assumed to have beside its own
SALTS = 16  # a pattern's row is repeated so often, for joins with patterns that are everywhere


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    least, most = {"card": (12, 19), "phone": (9, 15)}[kind]
    fits = F.length(_digits(match)).between(least, most)
    return F.when(fits, F.call_function("luhn_check", _digits(match))).otherwise(False) if kind == "card" else fits


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches of ``pattern``: number, text, and the text between it and the one before."""
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"), match.alias("match")))
    found = F.filter(pairs, lambda x: x["match"].isNotNull())
    return F.transform(found, lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), x["gap"].alias("gap"),
                                                    x["before"].alias("before"), x["match"].alias("match")))


def _located(docs: DataFrame) -> DataFrame:
    """Every valid match and every candidate with its place, and a row without a kind for
    each document that has none. A candidate that overlaps a match has its kind as ``seed``."""
    text = F.coalesce("text", F.lit(""))
    every = F.concat(*(_matches(text, kind, pattern) for kind, pattern in [*PATTERNS.items(), ("candidate", CANDIDATE)]))
    rows = (
        docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))  # numbered before they multiply
        .select("doc_id", "row", F.explode_outer(F.when(text.rlike("[0-9@]"), every)).alias("m"))
        .select("doc_id", "row", "m.*")
    )
    valid = F.lit(True)
    for kind in KINDS:
        valid = F.when(F.col("kind") == kind, _valid(kind, F.col("match"))).otherwise(valid)
    so_far = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("gap") + F.length("match")).over(so_far)
    candidate = F.col("kind") == "candidate"
    core = F.when(candidate, F.btrim("match", F.lit(PUNCTUATION))).otherwise(F.col("match"))
    skipped = F.when(candidate, F.length("match") - F.length(F.ltrim("match", F.lit(PUNCTUATION)))).otherwise(0)
    spans = (
        rows.repartition("row")  # serves the windows below, too
        .withColumn("start", stop - F.length("match") + skipped).withColumn("match", core)
        .withColumn("end", F.col("start") + F.length("match"))
        .where(valid)
    )
    # Both orders look back only: a window that looks ahead to the end takes quadratic time.
    forward, backward = (
        Window.partitionBy("row").orderBy(order).rangeBetween(Window.unboundedPreceding, 0) for order in (F.asc("start"), F.desc("start"))
    )
    known = F.col("kind").isin(KINDS)
    before = F.max(F.when(known, F.struct("end", "kind"))).over(forward)
    behind = F.min(F.when(known, F.struct("start", "kind"))).over(backward)
    words = F.regexp_extract("before", r"(?:\S+\s+)?\S+\s*$", 0)
    return spans.select(
        "doc_id", "row", "kind", "start", "end",
        F.when(candidate, F.lower("match")).alias("instance"),
        F.when(candidate, F.lower(F.rtrim(F.regexp_replace(words, r"\s+", " ")))).alias("pattern"),
        F.when(candidate, F.when(before["end"] > F.col("start"), before["kind"]).when(behind["start"] < F.col("end"), behind["kind"])).alias("seed"),
    )


def _salted(patterns: DataFrame) -> DataFrame:
    return patterns.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def _salt(*columns: str) -> Column:
    return F.pmod(F.hash(*columns), F.lit(SALTS)).alias("salt")


def confident_patterns(candidates: DataFrame) -> DataFrame:
    """``pattern``, ``kind`` and ``score`` of the patterns that can be trusted.

    ``candidates`` has ``pattern``, ``instance`` and ``seed`` (its known kind, or null). A
    pattern's score for a kind is the share of that kind among its different identifiers. In
    every round, those behind a trusted pattern become known with that pattern's score.
    """
    edges = stored(candidates.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "private-data")
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    seeds = edges.where("seed IS NOT NULL").select("pattern", F.col("seed").alias("kind"), F.lit(1.0).alias("known"))
    unknown = edges.where("seed IS NULL").select("pattern", "instance", _salt("instance"))
    learned = None
    for _ in range(ROUNDS):
        hits = seeds if learned is None else seeds.union(learned)
        trusted = stored(
            hits.groupBy("pattern", "kind").agg(F.sum("known").alias("known")).join(sizes, "pattern")
            .select("pattern", "kind", (F.col("known") / (F.col("size") + DOUBT)).alias("score")).where(F.col("score") >= CONFIDENT),
            "private-data",
        )
        scores = unknown.join(_salted(trusted), ["pattern", "salt"]).groupBy("instance", "kind").agg(F.max("score").alias("known"))
        learned = unknown.join(scores, "instance").select("pattern", "kind", "known")
    return trusted


def find_private_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs``: an array of ``start``, ``end``
    (characters, end exclusive), ``kind`` and ``by_context``, in the order of ``start`` and KINDS.

    Finds by context never overlap those by form. Null and empty texts have no spans, and
    repeated rows have theirs each; copies of a text do not add weight to a pattern. Only
    ``doc_id`` and ``text`` are read. Very long texts are read whole, in linear time.
    """
    located = stored(_located(docs), "private-data")
    likely = (F.length(_digits(F.col("instance"))) >= MIN_DIGITS) | F.contains("instance", F.lit("@"))
    candidates = located.where((F.col("kind") == "candidate") & likely & (F.col("pattern") != ""))
    trusted = confident_patterns(candidates)
    best = trusted.groupBy("pattern").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    found = (
        candidates.where("seed IS NULL").drop("kind").withColumn("salt", _salt("row", "start"))
        .join(_salted(best), ["pattern", "salt"]).select("doc_id", "row", "kind", "start", "end", F.lit(True).alias("by_context"))
    )
    own = F.when(F.col("kind") != "candidate", F.col("kind"))  # a candidate's row only keeps its document
    spans = located.select("doc_id", "row", own.alias("kind"), "start", "end", F.lit(False).alias("by_context")).union(found)
    rank = F.array_position(F.lit(KINDS), F.col("kind")).alias("rank")
    ordered = F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), F.struct("start", rank, "end", "kind", "by_context"))))
    return spans.groupBy("row").agg(F.first("doc_id").alias("doc_id"), ordered.alias("spans")).select("doc_id", "spans")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
