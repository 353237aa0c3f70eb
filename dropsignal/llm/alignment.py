"""Which tokens of two tokenizers cover the same text, over a whole corpus.

Every text is encoded by both. Where tokens of both end at the same byte, the text is cut
into groups. Most groups are one token of each with the same bytes: for these a map from one
vocabulary to the other, made once, gives the partner, and they are counted in arrays as long
as the vocabulary. Only the pairs of other groups are shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsignal.llm.tables import stored
from dropsignal.llm.tokens import PATTERN
from dropsignal.workers import ship_package

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Texts are encoded together up to about this many characters.
CHUNK_CHARS = 1 << 20
# The fast encoder gives up on about a million spaces in a row; longer texts take the other.
FAST_CHARS = 500_000
# A pair with at least one in so many links is looked up in memory, any other by a join. So
# at most this many pairs are in memory, and no key of the join holds a larger share.
COMMON_PAIRS = 100_000


class Tokenizers(NamedTuple):
    """The files of a byte-level BPE tokenizer (a) and of a SentencePiece model (b)."""

    a: bytes
    b: bytes


def read_tokenizers(folder: str | None = None, a: str = BYTE_VOCABULARY, b: str = PIECE_VOCABULARY) -> Tokenizers:
    """Both files from ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (a, b):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    return Tokenizers(*files)


def _byte_symbols() -> dict[str, int]:
    """The byte for each character in which byte-level vocabularies are written: visible
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Both tokenizers with the bytes of their tokens, and the map between equal ones."""

    def __init__(self, files: Tokenizers) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self._a = tokenizers.Tokenizer.from_str(files.a.decode())
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=files.b)
        symbols = _byte_symbols()
        names = self._a.get_vocab()
        self.a_bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.a_bytes[i] = bytes(symbols[c] for c in name) if all(c in symbols for c in name) else name.encode()
        self._fast = self._fast_encoder(json.loads(files.a))
        single, whole = {}, {}
        self.b_bytes = []
        for i in range(self._b.get_piece_size()):
            piece = self._b.id_to_piece(i)
            is_byte = self._b.is_byte(i)
            self.b_bytes.append(bytes([int(piece[3:-1], 16)]) if is_byte else piece.replace("▁", " ").encode())
            if not (self._b.is_control(i) or self._b.is_unknown(i)):
                (single if is_byte else whole)[self.b_bytes[-1]] = i
        same = single | whole
        self.a_lengths = np.array([len(x) for x in self.a_bytes], np.int64)
        self.b_lengths = np.array([len(x) for x in self.b_bytes], np.int64)
        #: For each id of a, the id of b with the same bytes, or -1.
        self.partner = np.array([same.get(x, -1) for x in self.a_bytes], np.int64)
        self._pair_names = np.array([f"{i}|{j}" for i, j in enumerate(self.partner.tolist())], object)
        self.id_type = np.min_scalar_type(len(self.a_bytes))
        self.pair_type = np.min_scalar_type(len(self.a_bytes) * len(self.b_bytes))

    def _fast_encoder(self, file: dict) -> tiktoken.Encoding | None:
        """An encoder with the same results in a fifth of the time, for vocabularies whose ids
        rise in the order of the merges and that cut texts in the usual way."""
        names = self._a.get_vocab(with_added_tokens=False)
        merged = [names["".join(m.split(" ") if isinstance(m, str) else m)] for m in file["model"]["merges"]]
        usual = {"type": "ByteLevel", "use_regex": True}
        if merged != sorted(merged) or file["normalizer"] or usual != {"use_regex": True} | {k: v for k, v in file["pre_tokenizer"].items() if k in usual}:
            return None
        special = {x["id"] for x in file["added_tokens"]}
        ranks = {self.a_bytes[i]: i for i in names.values() if i not in special}
        return tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _encode_a(self, text: str) -> list[int]:
        if self._fast and len(text) < FAST_CHARS:
            return self._fast.encode_ordinary(text)
        return self._a.encode(text, add_special_tokens=False).ids

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for a pair of ids."""
        return a * len(self.b_bytes) + b

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of both for each text with a space before it; none if either loses bytes."""
        for text, b in zip(texts, self._b.encode(texts, num_threads=1), strict=True):
            a, data = self._encode_a(" " + text), b" " + text.encode()
            if not text or b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
                a = b = []
            yield np.array(a, np.int64), np.array(b, np.int64)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The groups as text, the ids of a in groups of two equal tokens, and the pairs that
        overlap in all other groups."""
        if not len(a):
            return [], a, a
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        # Between two neighbouring ends, exactly one token of each overlaps.
        marks = np.zeros(a_ends[-1] + 1, np.uint8)
        marks[a_ends] = 1
        marks[b_ends] |= 2
        marks = marks[marks > 0]
        a_ends_here, b_ends_here, closes = marks & 1, marks >> 1, marks == 3
        a_at, b_at = np.cumsum(a_ends_here, dtype=np.int64) - a_ends_here, np.cumsum(b_ends_here, dtype=np.int64) - b_ends_here
        opens = np.concatenate([[True], closes[:-1]])
        equal = opens & closes & (self.partner[a[a_at]] == b[b_at])
        groups = self._pair_names[a[a_at[closes]]]
        a_last, b_last = a_at[closes] + 1, b_at[closes] + 1
        for i in np.flatnonzero(~equal[closes]).tolist():
            of_a = a[a_last[i - 1] if i else 0 : a_last[i]].tolist()
            of_b = b[b_last[i - 1] if i else 0 : b_last[i]].tolist()
            groups[i] = ",".join(map(str, of_a)) + "|" + ",".join(map(str, of_b))
        return groups.tolist(), a[a_at[equal]], self.pair(a[a_at[~equal]], b[b_at[~equal]])


@lru_cache(maxsize=1)
def aligner(files: Tokenizers) -> Aligner:
    return Aligner(files)


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in lists of at most CHUNK_CHARS characters, or of one longer text."""
    chunk, chars = [], 0
    for text in texts:
        if chunk and chars + len(text) > CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
        chunk.append(text)
        chars += len(text)
    if chunk:
        yield chunk


def aligned(text: Column, files: Tokenizers) -> Column:
    """A struct with the counts of tokens, groups and links of a text, the digest of its
    groups, and its links in short: ``equal`` (ids of a) and ``other`` (pairs)."""
    fields = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
              "groups_sha256": pa.string(), "equal": pa.binary(), "other": pa.binary()}

    @F.arrow_udf("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, equal binary, other binary")
    def run(texts: pa.Array) -> pa.Array:
        tools, rows = aligner(files), []
        for chunk in _chunks([t or "" for t in texts.to_pylist()]):
            for a, b in tools.encode(chunk):
                groups, equal, other = tools.align(a, b)
                name = sha256(";".join(groups).encode()).hexdigest() if groups else ""
                rows.append((len(a), len(b), len(groups), len(equal) + len(other), name,
                             equal.astype(tools.id_type).tobytes(), other.astype(tools.pair_type).tobytes()))
        columns = list(zip(*rows, strict=True)) or [()] * len(fields)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values(), strict=True)], list(fields))

    return run(text)


def _joined(column: pa.Array, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).astype(np.int64)


def count_pairs(links: DataFrame, files: Tokenizers) -> DataFrame:
    """For every linked ``pair`` of ids: its links ``n`` in the corpus, whether it is ``equal``
    in bytes and stood alone somewhere, and whether no pair of its b id has more (``best``)."""

    def count_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(files)
        seen = np.zeros(len(tools.a_bytes), np.int64)
        for batch in batches:
            seen += np.bincount(_joined(batch.column(0), tools.id_type), minlength=len(seen))
        ids = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(tools.pair(ids, tools.partner[ids])), pa.array(seen[ids])], ["pair", "n"])

    def count_other(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(files)
        for batch in batches:
            pairs, n = np.unique(_joined(batch.column(0), tools.pair_type), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], ["pair", "n"])

    def totals(column: str, count) -> DataFrame:
        rows = links.select(column).mapInArrow(count, "pair long, n long")
        return rows.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("equal", F.lit(column == "equal"))

    pairs = stored(
        totals("equal", count_equal).union(totals("other", count_other))
        .groupBy("pair").agg(F.sum("n").alias("n"), F.max("equal").alias("equal")), "alignment")
    b = F.col("pair") % len(aligner(files).b_bytes)
    most = pairs.groupBy(b.alias("b")).agg(F.max("n").alias("most"))
    # One row for each id of b at most.
    return stored(pairs.withColumn("b", b).join(F.broadcast(most), "b").select("pair", "n", "equal", (F.col("n") == F.col("most")).alias("best")), "alignment")


def _sums(links: DataFrame, counts: DataFrame, files: Tokenizers) -> DataFrame:
    """For every ``row``: ``count_sum`` and ``n_best`` over its links."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("equal") | (F.col("n") * COMMON_PAIRS >= total)).orderBy("pair").toArrow()
    pairs, n, best = (common[c].to_numpy() for c in ("pair", "n", "best"))

    @F.arrow_udf("count_sum long, n_best long, rare array<long>")
    def look_up(equal: pa.Array, other: pa.Array) -> pa.Array:
        tools = aligner(files)
        sums, bests, rare = [], [], []
        for ours, theirs in zip(equal, other, strict=True):
            ids = np.frombuffer(ours.as_py(), tools.id_type).astype(np.int64)
            found = np.concatenate([tools.pair(ids, tools.partner[ids]), np.frombuffer(theirs.as_py(), tools.pair_type).astype(np.int64)])
            at = np.searchsorted(pairs, found)
            known = np.zeros(len(found), bool) if not len(pairs) else pairs[np.minimum(at, len(pairs) - 1)] == found
            sums.append(int(n[at[known]].sum()))
            bests.append(int(best[at[known]].sum()))
            rare.append(found[~known])
        return pa.StructArray.from_arrays([pa.array(sums, pa.int64()), pa.array(bests, pa.int64()), pa.array(rare, pa.list_(pa.int64()))],
                                          ["count_sum", "n_best", "rare"])

    sums = stored(links.select("row", look_up("equal", "other").alias("s")).select("row", "s.*"), "alignment")
    others = sums.select("row", F.explode("rare").alias("pair")).join(counts, "pair").select(
        "row", F.col("n").alias("count_sum"), F.col("best").cast("long").alias("n_best"))
    return sums.drop("rare").union(others).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))


def align_documents(docs: DataFrame, files: Tokenizers) -> DataFrame:
    """How the tokens of both tokenizers match in every document.

    One row per row of ``docs``: its tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``
    (pairs of tokens that overlap), ``n_best`` (links whose pair is the commonest of its b
    id), ``count_sum`` (how often the pairs of its links are linked in the corpus) and
    ``groups_sha256``. Null and empty texts, and texts that either tokenizer does not give
    back byte for byte, have no tokens. Repeated rows count each. Only ``doc_id`` and
    ``text`` are read. A text is encoded in one piece, so its task needs memory for its tokens.
    """
    ship_package(docs.sparkSession)
    links = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), aligned(F.col("text"), files).alias("s"))
                   .select("doc_id", "row", "s.*"), "alignment")
    sums = _sums(links, count_pairs(links, files), files)
    return links.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
