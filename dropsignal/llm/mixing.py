"""Mix overlapping sources to target weights with a minimum-cost flow.

Documents are summed by membership pattern: the set of sources that hold them. The flow
sends words from patterns to source quotas. Reading a pattern's words a second or third
time costs more each time, so the cheapest flow repeats as little as it can. A seeded hash
of the document id then decides which documents fill each quota.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropsignal.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
# More distinct patterns than this are refused: the flow is solved on the driver.
MAX_PATTERNS = 20_000
# The hash is read in digits of this many bits, from the top.
_DIGIT, _DIGITS = 12, 4


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_shares(sizes: list[int], weights: list[float], repeats: int = MAX_REPEATS) -> list[float]:
    """Split the sum of ``sizes`` by ``weights``. A share stops at ``repeats`` times its
    size and the excess is split again among the others, until none is above."""
    shares, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total >= repeats * sizes[i]}
        for i in full or open_:
            shares[i] = float(repeats * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(shares[i] for i in full)
        open_ -= full
    return shares


def cheapest_flow(
    patterns: dict[tuple, int], quotas: dict[object, int], repeats: int = MAX_REPEATS
) -> dict[tuple[tuple, object], int]:
    """Words that each pattern gives each of its sources, at the least repetition cost.

    ``patterns`` maps a tuple of sources to its number of words, ``quotas`` a source to
    the words it needs. The n-th reading of a pattern costs n - 1 a word. Repeatedly finds
    the cheapest way to bring words to an unfilled quota, which may re-route earlier words.
    A quota that its patterns cannot fill stays partly unfilled.
    """
    flow = {(p, s): 0 for p in patterns for s in p}
    used = dict.fromkeys(patterns, 0)
    need = {s: q for s, q in quotas.items() if q > 0}
    holders: dict[object, list[tuple]] = {}
    for p in patterns:
        for s in p:
            holders.setdefault(s, []).append(p)

    def cost(p: tuple) -> int:
        return used[p] // patterns[p]

    for source in list(need):
        while need[source]:
            # Breadth first over sources: one gives up a pattern's words if it can get others.
            came: dict[object, tuple | None] = {source: None}
            queue, best = [source], None
            while queue:
                at = queue.pop(0)
                for p in holders.get(at, []):
                    if patterns[p] and used[p] < repeats * patterns[p] and (best is None or cost(p) < best[0]):
                        best = (cost(p), at, p)
                    for other in p:
                        if other not in came and flow[p, other]:
                            came[other] = (at, p)
                            queue.append(other)
            if best is None:
                break
            _, at, pattern = best
            amount = min(need[source], patterns[pattern] - used[pattern] % patterns[pattern])
            steps, node = [], at
            while came[node]:
                to, p = came[node]
                amount = min(amount, flow[p, node])
                steps.append((p, node, to))
                node = to
            used[pattern] += amount
            flow[pattern, at] += amount
            for p, giver, taker in steps:
                flow[p, giver] -= amount
                flow[p, taker] += amount
            need[source] -= amount
    return flow


def _cuts(rows: DataFrame, wanted: list[tuple[int, int, int]]) -> dict[int, tuple[int, float]]:
    """For each (request, pattern number, words): the point in hash order up to which the
    pattern's documents have that many words.

    The point is a hash prefix and the part of the documents with just this prefix that is
    still needed. Each pass reads one more digit of the hash, only where the point lies, and
    returns one row per request, so no pattern's documents are sorted or gathered.
    """
    spark = rows.sparkSession
    state = [(r, p, 0, float(w), 0.0) for r, p, w in wanted]
    schema = "request int, pattern int, prefix long, words double, inside double"
    for digit in range(1, _DIGITS + 1):
        if not state:
            break
        asked = spark.createDataFrame(state, schema)
        shift = _DIGIT * (_DIGITS - digit)
        here = (
            rows.join(F.broadcast(asked), "pattern")
            .where(F.shiftright("hash", shift + _DIGIT) == F.col("prefix"))
            .groupBy("request", "pattern", "words", F.shiftright("hash", shift).alias("prefix"))
            .agg(F.sum("size").cast("double").alias("inside"))
        )
        upto = Window.partitionBy("request").orderBy("prefix")
        found = (
            here.withColumn("upto", F.sum("inside").over(upto))
            .where("upto > words")
            .groupBy("request")
            .agg(F.min_by(F.struct("pattern", "prefix", (F.col("words") - F.col("upto") + F.col("inside")).alias("words"), "inside"), "prefix").alias("x"))
            .select("request", "x.*")
        )
        state = [tuple(x) for x in found.collect()]
    return {r: (prefix, words / inside) for r, _, prefix, words, inside in state}


def _seeded(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _DIGIT * _DIGITS)


def plan_mix(rows: DataFrame, quotas: dict[object, int], seed: int = 0) -> DataFrame:
    """Which part of each membership pattern fills which source's quota.

    ``rows`` has ``doc_id``, ``size`` (words) and ``sources`` (a sorted array without
    repeats; null can be a source). The plan has a row per pattern and source: the pattern's
    readings laid end to end form a line, and each source owns one stretch of it.
    """
    spark = rows.sparkSession
    hashed = stored(rows.select("size", "sources", _seeded(seed).alias("hash")), "mixing")
    sums = hashed.groupBy("sources").agg(F.sum("size").alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(sums) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} distinct sets of sources")
    patterns = {tuple(x.sources): int(x.size) for x in sums if x.sources and x.size}
    order = sorted(patterns, key=repr)
    flow = cheapest_flow({p: patterns[p] for p in order}, quotas)

    stretches, wanted = [], []
    for number, p in enumerate(order):
        end = 0
        for source in p:
            start, end = end, end + flow[p, source]
            ends = []
            for at in (start, end):
                turns, rest = divmod(at, patterns[p])
                ends += [turns, len(wanted)]
                wanted.append((len(wanted), number, rest))
            stretches.append((list(p), source, *ends))
    numbers = spark.createDataFrame([(i, list(p)) for i, p in enumerate(order)], "pattern int, sources array<string>")
    cuts = _cuts(hashed.join(F.broadcast(numbers), "sources"), [x for x in wanted if x[2]])
    nowhere = (0, 0.0)
    return spark.createDataFrame(
        [(p, s, a, *cuts.get(i, nowhere), b, *cuts.get(j, nowhere)) for p, s, a, i, b, j in stretches],
        "sources array<string>, source string, turns_a long, prefix_a long, part_a double,"
        "turns_b long, prefix_b long, part_b double",
    )


def take(rows: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``rows`` with ``source`` and ``taken``: one row per document and source of it.

    ``taken`` counts the words that the mix takes, repeats included: 0 where it takes none,
    and at most three times ``size`` over all sources of a document. Where a quota is full,
    one document is taken in part. Equal runs give equal results, and repeated rows are
    taken alike. Documents whose pattern has no words or no sources give null.
    """
    rows = rows.withColumn("hash", _seeded(seed))

    def before(end: str) -> Column:
        """Words of the document that lie before this end of the stretch."""
        prefix, size = F.col(f"prefix_{end}"), F.col("size")
        partly = (
            F.when(F.col("hash") < prefix, size)
            .when(F.col("hash") == prefix, F.floor(size * F.col(f"part_{end}")))
            .otherwise(0)
        )
        return size * F.col(f"turns_{end}") + partly

    return (
        # The plan has at most MAX_PATTERNS patterns.
        rows.join(F.broadcast(plan), "sources", "left")
        .withColumn("taken", (before("b") - before("a")).cast("long"))
        .drop(*(c for c in plan.columns if c not in ("sources", "source")), "hash")
    )


def weighted_quotas(totals: dict[object, int], cycle: tuple[float, ...] = (1, 2, 3)) -> dict[object, float]:
    """Target words of each source. Sources in code-point order, null last, have the
    weights of ``cycle``, repeating; together they get as many words as there are."""
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    shares = capped_shares([totals[s] for s in names], [cycle[i % len(cycle)] for i in range(len(names))])
    return dict(zip(names, shares, strict=True))


def words_by_source(docs: DataFrame) -> dict[object, int]:
    """Number of words of each value of ``source``. The list of sources is assumed short."""
    sums = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("words"))
    return {x.source: int(x.words) for x in sums.collect()}
