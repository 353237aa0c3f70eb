"""Remove passages that occur earlier in the corpus, to the byte.

A passage is repeated if ``WINDOW`` of its bytes in a row also start earlier: in a document
with a smaller id, or further ahead in the same one. Documents are cut into stretches of
windows that share their least-hashed gram, so equal windows always meet under one gram.
The edges of a passage that many documents share put many different strings under one gram;
those are cut again, so that what meets shares nearly a whole window.
There, suffix order finds them: each shard of stretches has a Burrows-Wheeler transform, and
the transforms are merged by refining their interleave one symbol a round, without sorting
the suffixes again. The rounds also give the common prefixes, and with them the intervals
of suffixes that share a whole window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsignal.llm.tables import stored
from dropsignal.workers import ship_package

WINDOW, GRAM = 100, 32
# The filter of repeated grams has 2**FILTER_BITS bits whatever the corpus is. More bits let
# fewer single grams through; they cost work but never change the result.
FILTER_BITS = 27
_BITMAP = 32_768  # bits of one of Spark's bitmaps
# Small enough for the arrays of a merge to stay in a core's cache.
SHARD_BYTES, BATCH_BYTES = 8 << 10, 16 << 10
# Symbols that the merge refines by in one round: a power of two that divides WINDOW.
ROUND = 4
# Grams with more different strings than this are cut again, into parts of PART windows.
MAX_STRINGS, PART = 32, 4
# Texts are searched by so many windows at a time. A stretch has at most LONGEST windows;
# since that is a multiple of most short periods, the pieces of a periodic text are alike.
BLOCK, LONGEST = 1 << 20, 5040


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _grams(text: bytes) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from every place on."""
    grams = np.frombuffer(text, np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] | grams[width:] << np.uint64(8 * width)
    for width in (8, 16):
        grams = _mix(grams)
        grams = grams[:-width] * np.uint64(0x9E3779B97F4A7C15) + grams[width:]
    return _mix(grams)


def _block_stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    grams = _grams(text)
    least, covered, wanted = grams, 1, WINDOW - GRAM + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    same = least[1:] == least[:-1]
    # The window after one that begins with the least gram needs another place of that gram.
    again = np.append(same & (grams[: len(same)] == least[:-1]), False)
    starts = np.concatenate([[0], np.flatnonzero(~same) + 1])
    loops = np.logical_or.reduceat(again, starts)
    sizes = np.diff(starts, append=len(least))
    pieces = -(-sizes // LONGEST)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + number * LONGEST
    return least[starts].view(np.int64), starts, np.append(starts[1:], len(least)), np.repeat(loops, pieces)


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(gram, first window, end of windows, loops) of the stretches of a text.

    All windows of a stretch have the same least gram, a hash of ``GRAM`` bytes. A stretch
    loops if that gram occurs in it again, so that it may repeat its own windows.
    """
    none = np.zeros(0, np.int64)
    found = [(none, none, none, none.astype(bool))]
    for at in range(0, len(text) - WINDOW + 1, BLOCK):
        gram, start, end, loops = _block_stretches(text[at : at + BLOCK + WINDOW - 1])
        found.append((gram, start + at, end + at, loops))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, and each key's place among the distinct ones."""
    order = np.argsort(keys)
    ordered = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
    return order, rank


def _transform(shard: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix order of a shard's strings, their Burrows-Wheeler transform, and for each row
    the row of the suffix that starts one symbol before. Strings are cyclic."""
    ends = np.cumsum(lengths)
    at, begins = np.arange(len(shard)), ends - lengths
    after, before = at + 1, at - 1
    after[ends - 1], before[begins] = begins, ends - 1
    # Seven symbols of nine bits fit one number; from there on, the width doubles.
    keys, later, width = shard.astype(np.int64), at, 7
    for _ in range(width - 1):
        later = after[later]
        keys = keys << 9 | shard[later]
    after = after[later]
    order, rank = _ranks(keys)
    while width < WINDOW and rank[order[-1]] < len(shard) - 1:
        order, rank = _ranks(rank * len(shard) + rank[after])
        after, width = after[after], 2 * width
    row = np.empty_like(order)
    row[order] = at
    return order, shard[before[order]], row[before[order]]


def window_groups(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, offset, group) of every window of ``strings``; equal windows share a group."""
    shards, filled = [[]], 0
    for s in strings:
        if filled and filled + len(s) > SHARD_BYTES:
            shards.append([])
            filled = 0
        shards[-1].append(s)
        filled += len(s)
    suffixes, symbols, previous, start = [], [], [], 0
    for shard in shards:
        # Symbol 0 ends each string; bytes count from 1.
        text = np.concatenate([x for s in shard for x in (np.frombuffer(s, np.uint8).astype(np.uint16) + 1, np.zeros(1, np.uint16))])
        order, transform, back = _transform(text, np.array([len(s) + 1 for s in shard]))
        suffixes.append(order + start)
        symbols.append(transform)
        previous.append(back + start)
        start += len(text)
    suffixes, symbols, previous = map(np.concatenate, (suffixes, symbols, previous))
    # A round goes back ROUND symbols at once: they are coded as one, in the same order.
    for _ in range(ROUND.bit_length() - 1):
        symbols = _ranks(symbols[previous].astype(np.int64) * (start + 300) + symbols)[1]
        previous = previous[previous]
    symbols = symbols.astype(np.min_scalar_type(symbols.max()))  # short ones sort by radix
    # Rows of all shards, one shard after the other; after n rounds they are in the order
    # of their first n * ROUND symbols, and a block holds the rows that agree in all of them.
    rows, block = np.arange(start), np.zeros(start, np.int32)
    for _ in range(WINDOW // ROUND):
        symbol = symbols.take(rows)
        order = np.argsort(symbol, kind="stable")
        block, symbol, rows = block.take(order), symbol.take(order), previous.take(rows.take(order))
        changes = np.zeros(start, bool)
        np.not_equal(block[1:], block[:-1], out=changes[1:])
        changes[1:] |= symbol[1:] != symbol[:-1]
        block = np.cumsum(changes, dtype=np.int32)
    lengths = np.array([len(s) + 1 for s in strings])
    group = np.empty(start, np.int64)
    group[suffixes[rows]] = block
    string = np.repeat(np.arange(len(strings)), lengths)
    offset = np.arange(start) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = offset + WINDOW < np.repeat(lengths, lengths)
    return string[whole], offset[whole], group[whole]


def first_places(strings: list[bytes], docs: list[int], starts: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Where the windows of each string occur first, as (string, offset, end offset, doc,
    start) of runs that occur first side by side. ``docs`` and ``starts`` say where each
    string itself occurs first."""
    string, offset, group = window_groups(strings)
    doc, at = np.array(docs)[string], np.array(starts)[string] + offset
    order = np.lexsort((at, doc, group))
    leads = np.concatenate([[True], np.diff(group[order]) != 0])
    first = np.empty_like(order)
    first[order] = order[leads][np.cumsum(leads) - 1]
    doc, at = doc[first], at[first]
    cut = np.concatenate([[True], (np.diff(string) != 0) | (np.diff(doc) != 0) | (np.diff(at) != 1)])
    begin = np.flatnonzero(cut)
    end = np.append(begin[1:], len(cut))
    yield from zip(string[begin].tolist(), offset[begin].tolist(), (offset[end - 1] + 1).tolist(), doc[begin].tolist(), at[begin].tolist(), strict=True)


def _repeated_grams(texts: DataFrame) -> np.ndarray:
    """A bit for each hashed gram that starts more than one stretch."""

    @F.arrow_udf("array<long>")
    def grams(column: pa.Array) -> pa.Array:
        # A stretch that loops counts twice.
        found = [np.concatenate([gram, gram[loops]]) for gram, _, _, loops in (stretches(t.as_py()) for t in column)]
        offsets = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))

    bit = F.col("gram").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    maps = (
        texts.select(F.explode(grams("text")).alias("gram")).groupBy("gram").count().where("count > 1")
        .groupBy(F.floor(bit / _BITMAP).cast("int").alias("map")).agg(F.bitmap_construct_agg(bit % _BITMAP).alias("bits"))
    )
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for x in maps.toLocalIterator():  # at most 2**FILTER_BITS bits in all
        bits[x.map * _BITMAP // 8 :][: _BITMAP // 8] = np.frombuffer(x.bits, np.uint8)
    return bits


def _candidates(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """The stretches whose gram is repeated, with their bytes."""
    shared = texts.sparkSession.sparkContext.broadcast(bits)
    kind = pa.struct([("gram", pa.int64()), ("start", pa.int64()), ("piece", pa.binary()), ("loops", pa.bool_())])

    @F.arrow_udf("array<struct<gram:long,start:long,piece:binary,loops:boolean>>")
    def pieces(column: pa.Array) -> pa.Array:
        offsets, grams, begins, found, again = [0], [], [], [], []
        for value in column:  # one text at a time: a batch of them can be large
            text = value.as_py()
            gram, start, end, loops = stretches(text)
            low = gram & ((1 << FILTER_BITS) - 1)
            kept = np.flatnonzero(shared.value[low >> 3] >> (low & 7).astype(np.uint8) & 1)
            grams.append(gram[kept])
            begins.append(start[kept])
            again.append(loops[kept])
            found += [text[a : b + WINDOW - 1] for a, b in zip(start[kept].tolist(), end[kept].tolist(), strict=True)]
            offsets.append(len(found))
        none = np.zeros(0, np.int64)
        columns = [pa.array(np.concatenate([none, *grams])), pa.array(np.concatenate([none, *begins])), pa.array(found, pa.binary()),
                   pa.array(np.concatenate([none.astype(bool), *again]))]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(kind)))

    return texts.select("doc_id", F.explode(pieces("text")).alias("p")).select("doc_id", "p.*", F.xxhash64("p.piece").alias("print"))


def parts(piece: bytes, gram: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(first window, bytes, key) of the parts of a stretch with the least gram ``gram``.

    A window's part follows from how far into it its gram begins, so equal windows are in
    parts with equal keys. The key is text that all windows of the part hold, all but
    PART - 1 bytes of a window.
    """
    places = np.flatnonzero(_grams(piece).view(np.int64) == gram)
    windows = np.arange(len(piece) - WINDOW + 1)
    place = places[np.searchsorted(places, windows)]
    number = (place - windows) // PART
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(number) != 0) | (np.diff(place) != 0)]))
    ends = np.append(starts[1:], len(windows))
    shared = (place - number * PART)[starts]
    for start, end, at, n in zip(starts.tolist(), ends.tolist(), shared.tolist(), number[starts].tolist(), strict=True):
        yield start, piece[start : end + WINDOW - 1], bytes([n]) + piece[at : at + WINDOW - PART + 1]


def _cut_again(found: DataFrame) -> DataFrame:
    """Stretches in parts, each under a gram of its own."""
    kind = pa.struct([("at", pa.int64()), ("piece", pa.binary()), ("key", pa.binary())])

    @F.arrow_udf("array<struct<at:long,piece:binary,key:binary>>")
    def cut(pieces: pa.Array, grams: pa.Array) -> pa.Array:
        found = [list(parts(piece.as_py(), gram.as_py())) for piece, gram in zip(pieces, grams, strict=True)]
        columns = list(zip(*(x for part in found for x in part), strict=True)) or [(), (), ()]
        values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], fields=list(kind))
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), values)

    return found.select("doc_id", "start", F.explode(cut("piece", "gram")).alias("p")).select(
        "doc_id", F.xxhash64("p.key").alias("gram"), (F.col("start") + F.col("p.at")).alias("start"), "p.piece",
        F.lit(False).alias("loops"), F.xxhash64("p.piece").alias("print"))


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of first places for pieces that come in the order of their grams."""
    names = ["gram", "print", "from", "upto", "first_doc", "first_start"]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    def run(rows: list[tuple]) -> pa.RecordBatch:
        found = first_places([x[2] for x in rows], [x[3] for x in rows], [x[4] for x in rows])
        return table([(rows[s][0], rows[s][1], a, b, d, p) for s, a, b, d, p in found])

    def groups() -> Iterator[list[tuple]]:
        group = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group and group[0][0] != row[0]:
                    yield group
                    group = []
                group.append(row)
        if group:
            yield group

    rows, size, alone = [], 0, []
    for group in groups():
        gram, code, piece, doc, start, repeats, loops = group[0]
        if len(group) > 1 or loops:
            rows += group
            size += sum(len(x[2]) for x in group)
        elif repeats:  # the only string of its gram occurs first as a whole
            alone.append((gram, code, 0, len(piece) - WINDOW + 1, doc, start))
        if size >= BATCH_BYTES:
            yield run(rows)
            rows, size = [], 0
        if len(alone) >= 10_000:
            yield table(alone)
            alone = []
    if rows:
        yield run(rows)
    if alone:
        yield table(alone)


def _cut(text: Column, spans: Column) -> Column:
    """Bytes and runs removed from a text, and the digest of what is left."""

    @F.arrow_udf("struct<n_removed:long,n_spans:long,kept_sha256:string>")
    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            kept, at, removed, runs = hashlib.sha256(), 0, 0, 0
            reached = -1
            for span in sorted((x["from"], x["upto"]) for x in found or ()):
                runs += span[0] > reached
                if span[0] > at:
                    kept.update(text[at : span[0]])
                removed += max(0, span[1] - max(at, span[0]))
                at = reached = max(at, span[1])
            kept.update(text[at:])
            rows.append((removed, runs, kept.hexdigest()))
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
                                          ["n_removed", "n_spans", "kept_sha256"])

    return run(text, spans)


def repeated_spans(docs: DataFrame, max_strings: int = MAX_STRINGS) -> DataFrame:
    """``doc_id``, ``from`` and ``upto`` of byte ranges that occur earlier. They may overlap.

    ``docs`` has ``doc_id`` and ``text`` (binary). Of equal texts only the one with the
    smallest id is searched; the others are repeated as a whole. Grams with more than
    ``max_strings`` different strings are cut again, which never changes the result.
    """
    ship_package(docs.sparkSession)
    long = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= WINDOW)).select("doc_id", "text", F.sha2("text", 256).alias("digest"))
    firsts = long.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stored(
        long.select("doc_id", "digest", F.octet_length("text").cast("long").alias("upto"))
        .join(stored(firsts, "repeats"), "digest").where("doc_id > first").select("doc_id", F.lit(0).cast("long").alias("from"), "upto"),
        "repeats",
    )
    texts = long.join(copies, "doc_id", "left_anti").select("doc_id", "text")
    whole = stored(_candidates(texts, _repeated_grams(texts)), "repeats")
    crowded = stored(whole.select("gram", "print").distinct().groupBy("gram").count().where(F.col("count") > max_strings).select("gram"), "repeats")
    again = stored(_cut_again(whole.join(crowded, "gram", "left_semi")), "repeats")
    found = whole.join(crowded, "gram", "left_anti").select(again.columns).unionAll(again)
    strings = (
        found.groupBy("gram", "print")
        .agg(F.any_value("piece").alias("piece"), F.min(F.struct("doc_id", "start")).alias("first"),
             (F.count("*") > 1).alias("repeats"), F.any_value("loops").alias("loops"))
        .select("gram", "print", "piece", "first.doc_id", "first.start", "repeats", "loops")
    )
    runs = stored(
        strings.repartition("gram").sortWithinPartitions("gram")
        .mapInArrow(_resolve, "gram long, print long, from long, upto long, first_doc long, first_start long"),
        "repeats",
    )
    own = (F.col("doc_id") == F.col("first_doc")) & (F.col("start") + F.col("from") == F.col("first_start"))
    later = found.select("doc_id", "start", "gram", "print").join(runs, ["gram", "print"]).where(~own)
    return copies.unionAll(later.select("doc_id", F.col("start") + F.col("from"), F.col("start") + F.col("upto") + F.lit(WINDOW - 1)))


def remove_repeats(docs: DataFrame, max_strings: int = MAX_STRINGS) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its bytes, how many of them are removed
    and in how many runs, and the SHA-256 of the rest.

    A null text counts as empty. A row without an id has no place in the order: nothing is
    removed from it, nor because of it. Rows that repeat an id are one document.
    """
    rows = docs.select("doc_id", F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("text"))
    spans = repeated_spans(rows, max_strings).groupBy("doc_id").agg(F.collect_set(F.struct("from", "upto")).alias("spans"))
    return (
        rows.join(stored(spans, "repeats"), "doc_id", "left")
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), _cut(F.col("text"), F.col("spans")).alias("cut"))
        .select("doc_id", "n_bytes", "cut.*")
    )
