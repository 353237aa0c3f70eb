"""Find benchmark items inside documents, even when a few words differ.

A random walk over a text (the CGK embedding) turns edit distance into Hamming distance:
two similar texts, read by the same walk, soon show the same words at the same steps.
Item-sized windows of a document are looked up by the words at a few sampled steps, under
as many walks and samples as the wanted recall takes. Every candidate is then verified by
its exact edit distance, counted in words. Items of every length are found this way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsignal.llm.tables import stored
from dropsignal.workers import ship_package
from dropsignal.workspace import new_run_dir

SIMILARITY = 0.8
RECALL = 0.95
# Words of the items searched for in one pass over the documents; bounds the index in memory.
BLOCK_WORDS = 500_000
# Shorter items are reported, but are no reason to drop a document.
MIN_LEAK_WORDS = 8
# Longer items are looked up by parts.
PART_WORDS = 20
# Edited copies tried for each length of parts, to measure the recall.
_TRIALS = 400
# Steps sampled for one lookup, and lookups that share a walk.
_SAMPLED, _PER_WALK = 3, 4

# ASCII capitals become small letters and ASCII punctuation becomes a space.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text without case and punctuation; none for null."""
    return (text or b"").translate(_PLAIN).split()


def closest_passage(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """(edit distance, end) of the stretch of ``text`` nearest to the whole ``item``.

    Myers' bit-vector recurrence: bit i of the vectors says how the distance changes
    between the first i and i + 1 words of the item.
    """
    size = len(item)
    every, top = (1 << size) - 1, 1 << (size - 1)
    at: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        at[word] = at.get(word, 0) | 1 << i
    up, down, now = every, 0, size
    best = (size, 0)
    for end, word in enumerate(text.tolist(), 1):
        same = at.get(word, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (~(level | up) & every), up & level
        now += bool(rise & top) - bool(fall & top)
        rise, fall, level = rise << 1 & every, fall << 1 & every, same | down
        up, down = fall | (~(level | rise) & every), rise & level
        if now < best[0]:
            best = (now, end)
    return best


@lru_cache(maxsize=4096)
def _walk(number: int) -> tuple[np.ndarray, np.ndarray]:
    """What decides the moves of a walk at each step, and which steps each of its lookups
    samples, as shares of all steps."""
    random = np.random.default_rng(number)
    return random.integers(2**63, size=2 * PART_WORDS, dtype=np.uint64) * 2 + 1, random.random((_PER_WALK, _SAMPLED))


def _keys(walk: int, words: np.ndarray, starts: np.ndarray, length: int) -> list[np.ndarray]:
    """For each lookup of a walk, the key of the window of ``length`` words at each start.

    At each step the walk reads a word and then stays or moves on by one, as a hash of the
    word and the step says. So two texts that differ by a word can fall into step again.
    """
    turns, shares = _walk(walk)
    # A walk moves on at every second step, so it seldom leaves the window.
    sampled = (shares * (length * 3 // 2)).astype(int)
    keys = [np.full(len(starts), walk * _PER_WALK + k + 1, np.int64) for k in range(_PER_WALK)]
    at = starts.copy()
    for step in range(int(sampled.max()) + 1):
        seen = words[at]
        for k in np.nonzero(sampled == step)[0]:
            keys[k] = (keys[k] + seen) * 0x2545F4914F6CDD1D
            keys[k] ^= keys[k] >> 31
        at += ((seen.astype(np.uint64) + 1) * turns[step] >> 63).astype(np.int64)
    return keys


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    value = np.zeros(n, np.int64)
    for i in range(size):
        value = (value + words[i : i + n]) * 0x2545F4914F6CDD1D
        value ^= value >> 31
    return value


def _edited(words: list[int], edits: int, random: np.random.Generator) -> np.ndarray:
    """The words after ``edits`` random changes. New words are ones that no item has."""
    words = list(words)
    for _ in range(edits):
        at, kind = int(random.integers(len(words))), int(random.integers(3))
        words[at : at + (kind != 0)] = [0] * (kind != 1)
    return np.array(words, dtype=np.int32)


def _laid_out(texts: list[np.ndarray], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one stream, each followed by ``gap`` words of no item, and their starts."""
    space = np.zeros(gap, np.int32)
    ends = np.cumsum([0, *(len(x) + gap for x in texts)])
    return np.concatenate([space[:0], *(part for x in texts for part in (x, space))]), ends[:-1]


class _Lookup:
    """Integer keys with several rows each, kept as sorted arrays."""

    def __init__(self, keys: np.ndarray, *columns: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys, self.columns = keys[order], [c[order] for c in columns]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Position in ``keys`` of every row found, and the columns of these rows."""
        first = np.searchsorted(self.keys, keys)
        hit = np.flatnonzero(self.keys[np.minimum(first, len(self.keys) - 1)] == keys)
        first = first[hit]
        n = np.searchsorted(self.keys, keys[hit], side="right") - first
        rows = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
        return np.repeat(hit, n), *(c[rows] for c in self.columns)


class ItemIndex:
    """Lookup tables for one block of benchmark items.

    Items are looked up by parts of up to ``PART_WORDS`` words. In an edited copy, some part
    has no more than its share of the edits, so long items are found as often as short ones.
    """

    def __init__(self, items: list[tuple[int, bytes | None]], similarity: float = SIMILARITY, recall: float = RECALL):
        texts = [(i, words_of(t)) for i, t in items]
        texts = [(i, w) for i, w in texts if w]
        # 0 stands for every word that is in no item.
        self.number = {w: n for n, w in enumerate(sorted({w for _, words in texts for w in words}), 1)}
        self.items = [(i, np.array([self.number[w] for w in words], dtype=np.int32)) for i, words in texts]
        # 1 - 0.8 is slightly under 0.2 in floating point; the small addend makes up for it.
        self.edits = [int((1 - similarity) * len(x) + 1e-9) for _, x in self.items]
        self.gap = max([2 * PART_WORDS, *(len(x) + e for (_, x), e in zip(self.items, self.edits, strict=True))])
        # Parts by length: the item and the place in it; and the edits that a part may have.
        parts: dict[int, list[tuple[int, int]]] = {}
        self.shifts: dict[int, int] = {}
        for n, (_, words) in enumerate(self.items):
            count = -(-len(words) // PART_WORDS)
            for a, b in pairwise(len(words) * k // count for k in range(count + 1)):
                parts.setdefault(b - a, []).append((n, a))
                self.shifts[b - a] = max(self.shifts.get(b - a, 0), self.edits[n] // count)
        stream, firsts = _laid_out([x for _, x in self.items], self.gap)
        self.parts: dict[int, _Lookup] = {}
        self.walks: dict[int, int] = {}
        seeds: dict[int, list[np.ndarray]] = {}
        for length, places in sorted(parts.items()):
            item, offset = np.array(places, dtype=np.int32).T
            starts = firsts[item] + offset
            keys = self._draw_walks(length, stream, starts, recall)
            self.parts[length] = _Lookup(np.concatenate(keys), np.tile(item, len(keys)), np.tile(offset, len(keys)))
            # With one piece more than edits, one of them is whole in any match.
            step = length // (self.shifts[length] + 1)
            grams = _grams(stream, step)
            for at in range(0, step * (self.shifts[length] + 1), step):
                found = np.unique(grams[starts + at])
                seeds.setdefault(step, []).append(np.stack([found, np.full_like(found, length), np.full_like(found, at)]))
        self.seeds = {size: _Lookup(*np.concatenate(found, axis=1)) for size, found in seeds.items()}

    def _draw_walks(self, length: int, stream: np.ndarray, starts: np.ndarray, recall: float) -> list[np.ndarray]:
        """The keys of all parts of one length, for as many walks as it takes to find edited
        copies as often as wanted."""
        random = np.random.default_rng(length)
        tried = random.integers(len(starts), size=_TRIALS)
        copies = [_edited(stream[s : s + length].tolist(), self.shifts[length], random) for s in starts[tried]]
        edited, at = _laid_out(copies, self.gap)
        missed, keys, walk = np.ones(_TRIALS, bool), [], 0
        while missed.mean() > 1 - recall:
            own = _keys(walk, stream, starts, length)
            for mine, theirs in zip(own, _keys(walk, edited, at, length), strict=True):
                missed &= mine[tried] != theirs
            keys += own
            walk += 1
        self.walks[length] = walk
        return keys

    def _windows(self, stream: np.ndarray) -> dict[int, np.ndarray]:
        """Starts of the windows to look up, by their length.

        Only windows that line up with a whole piece of some part can hold a match, so the
        others are left out; this loses none.
        """
        starts: dict[int, list[np.ndarray]] = {}
        for size, seeds in self.seeds.items():
            grams = _grams(stream, size)
            filled = np.zeros(1 << 22, bool)
            filled[seeds.keys & 0x3FFFFF] = True
            near = np.flatnonzero(filled[grams & 0x3FFFFF])
            hit, lengths, offsets = seeds.find(grams[near])
            first = near[hit] - offsets
            for length in np.unique(lengths).tolist():
                shift = self.shifts[length]
                around = first[lengths == length][:, None] + np.arange(-shift, shift + 1)
                starts.setdefault(length, []).append(np.unique(around))
        return {n: (x := np.unique(np.concatenate(found)))[x >= 0] for n, found in starts.items()}

    def _candidates(self, stream: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items that may be in the stream: number, and the first and last place where one may start."""
        found = [np.zeros((2, 0), np.int64)]
        for length, starts in self._windows(stream).items():
            for walk in range(self.walks[length]):
                for keys in _keys(walk, stream, starts, length):
                    hit, item, offset = self.parts[length].find(keys)
                    found.append(np.unique(np.stack([item, starts[hit] - offset]), axis=1))
        group: tuple[int, int, int] | None = None
        for n, start in np.unique(np.concatenate(found, axis=1), axis=1).T.tolist():
            if group and group[0] == n and start - group[1] <= self.edits[n]:
                group = n, group[1], start
                continue
            if group:
                yield group
            group = n, start, start
        if group:
            yield group

    def search(self, texts: list[bytes | None]) -> Iterator[list[tuple[int, int, int, int]]]:
        """For each text, its matches: item id, first word, end word, edit distance."""
        if not self.items:
            yield from ([] for _ in texts)
            return
        numbers = [np.fromiter(map(self.number.get, words, repeat(0)), np.int32, len(words)) for words in map(words_of, texts)]
        # One text more, so that walks at the end of the last one find words to read.
        stream, firsts = _laid_out([*numbers, np.zeros(0, np.int32)], self.gap)
        found: list[tuple[int, int, int, int]] = []
        covered: dict[int, int] = {}
        for n, start, last in self._candidates(stream):
            item_id, words = self.items[n]
            edits = self.edits[n]
            if last < covered.get(n, last):
                continue
            low = max(0, start - edits)
            distance, end = closest_passage(words, stream[low : max(0, last) + len(words) + 2 * edits])
            if distance <= edits:
                found.append((low + end, item_id, max(low, low + end - len(words)), distance))
                covered[n] = low + end - edits
        matches: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        for end, item_id, start, distance in sorted(found):
            text = int(np.searchsorted(firsts, end - 1, side="right")) - 1
            first = int(firsts[text])
            matches[text].append((item_id, max(0, start - first), end - first, distance))
        yield from matches


def item_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS, min_words: int = 1) -> Iterator[list[tuple[int, bytes | None]]]:
    """The rows of ``benchmark`` (``item_id``, ``text``) with at least ``min_words`` words,
    some ``block_words`` words at a time."""
    block, size = [], 0
    for row in benchmark.select("item_id", F.encode("text", "UTF-8").alias("text")).orderBy("item_id", "text").toLocalIterator():
        text = bytes(row.text or b"")
        words = len(words_of(text))
        if words < min_words:
            continue
        block.append((row.item_id, text))
        size += words
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


_MATCHES = "array<struct<item_id:long,start:long,end:long,distance:long>>"


def benchmark_matches(text: Column, index: ItemIndex) -> Column:
    """The passages of the index's items in each text, as an array of structs: ``item_id``,
    the word positions ``start`` and ``end``, and the edit ``distance`` in words. Empty for
    null and empty texts."""
    names = ["item_id", "start", "end", "distance"]

    @F.arrow_udf(_MATCHES)
    def run(texts: pa.Array) -> pa.Array:
        found = index.search(texts.cast(pa.binary()).to_pylist())
        return pa.array([[dict(zip(names, m, strict=True)) for m in row] for row in found],
                        pa.list_(pa.struct([(n, pa.int64()) for n in names])))

    return run(text)


def contaminated(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document and benchmark passage in it: ``doc_id`` and the passage.

    Each block of items is searched for in a pass of its own, and its matches are written
    before the next is indexed, so only one index is in memory.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = new_run_dir(spark, "benchmark-matches")

    def found(matches: Column) -> DataFrame:
        return docs.select("doc_id", F.explode(matches).alias("match")).select("doc_id", "match.*")

    none = found(F.array().cast(_MATCHES))
    none.limit(0).write.parquet(path)
    for block in item_blocks(benchmark, block_words):
        found(benchmark_matches(F.col("text"), ItemIndex(block))).write.mode("append").parquet(path)
    return spark.read.schema(none.schema).parquet(path)


def without_matches(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS, min_words: int = MIN_LEAK_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of the benchmark.

    Items of under ``min_words`` words drop no document, since any text may use their words
    by chance. With several blocks of items, what each leaves is written before the next is
    indexed. Repeated rows are judged alike.
    """
    ship_package(docs.sparkSession)
    blocks = item_blocks(benchmark, block_words, min_words)
    block = next(blocks, None)
    while block:
        docs = docs.where(F.size(benchmark_matches(F.col("text"), ItemIndex(block))) == 0)
        block = next(blocks, None)
        if block:
            docs = stored(docs, "decontamination")
    return docs
