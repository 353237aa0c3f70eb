"""Count tokens by section while encoding each document as a whole.

Encoding sections one by one gives other tokens than the model sees at their borders. Here
a document is encoded once, every token's place is found from its length, and an interval
join gives tokens to sections. A token that crosses a border goes to one section by rule.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsignal.workers import ship_package

# How byte-level BPE vocabularies of this family cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
RULES = ("most", "start")
# White space as the pattern above understands it, and the length from which a run of it is
# encoded by itself: the encoder's search gives up on about a million in a row.
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = 100_000


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding and the byte length of each of its tokens."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def encode(encoding: tiktoken.Encoding, text: str, long_space: int = LONG_SPACE) -> np.ndarray:
    """Token ids of a text, however much white space it has in a row."""
    if len(text) < long_space:  # too short for such a run
        return encoding.encode_to_numpy(text, disallowed_special=())
    parts, at = [], 0
    for run in re.finditer(f"(?<!{_SPACE}){_SPACE}{{{long_space},}}", text):
        # The pattern takes a run as one piece, but leaves its last character to what follows.
        end = run.end() - (run.end() < len(text))
        parts.append(encoding.encode_to_numpy(text[at : run.start()], disallowed_special=()))
        parts.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], disallowed_special=())])


def owners(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """For each token the number of its section, and whether it crosses a border.

    Both arrays hold increasing offsets; together, tokens and sections each cover the whole
    text. Rule ``start`` picks the section where a token starts, ``most`` the one that holds
    most of it, and of equals the first.
    """
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    owner = first.copy()
    if rule == "most":
        for i in np.flatnonzero(last > first):
            cuts = np.clip(section_ends[first[i] : last[i] + 1], starts[i], token_ends[i])
            owner[i] = first[i] + int(np.argmax(np.diff(cuts, prepend=starts[i])))
    return owner, last > first


def line_sections(text: str) -> list[int]:
    """End of every line of a text, its line break included, in UTF-8 bytes."""
    ends, at = [], 0
    for line in text.split("\n"):
        at += len(line.encode()) + 1
        ends.append(at)
    ends[-1] -= 1  # no break after the last line
    return ends[:-1] if len(ends) > 1 and ends[-1] == ends[-2] else ends


def section_tokens(text: Column, vocabulary: bytes, rule: str = "most") -> Column:
    """Tokens of each line of a text: an array of ``start`` and ``end`` (UTF-8 offsets),
    ``n_tokens``, and ``n_crossing``, how many of these tokens cross a border.

    The counts of a text add up to the tokens of the whole. An empty or null text has one
    empty section without tokens.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}")
    names = ["start", "end", "n_tokens", "n_crossing"]

    def count(text: str | None) -> list[tuple[int, int, int, int]]:
        encoding, lengths = _encoder(vocabulary)
        if not text:
            return [(0, 0, 0, 0)]
        ends = np.array(line_sections(text))
        places = np.cumsum(lengths[encode(encoding, text)])
        owner, crossing = owners(places, ends, rule)
        tokens = np.bincount(owner, minlength=len(ends)).tolist()
        crossed = np.bincount(owner[crossing], minlength=len(ends)).tolist()
        return list(zip([0, *ends[:-1].tolist()], ends.tolist(), tokens, crossed, strict=True))

    @F.arrow_udf("array<struct<start:long,end:long,n_tokens:long,n_crossing:long>>")
    def run(texts: pa.Array) -> pa.Array:
        offsets, columns = [0], ([], [], [], [])
        for text in texts:
            rows = count(text.as_py())
            for column, values in zip(columns, zip(*rows, strict=True), strict=True):
                column.extend(values)
            offsets.append(offsets[-1] + len(rows))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names))

    return run(text)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A rank file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def count_by_section(docs: DataFrame, vocabulary: bytes, rule: str = "most") -> DataFrame:
    """One row per line of every document: ``doc_id``, the line's number from 0, its place
    and its tokens. Repeated rows are counted alike; only ``doc_id`` and ``text`` are read."""
    ship_package(docs.sparkSession)
    sections = section_tokens(F.col("text"), vocabulary, rule)
    return docs.select("doc_id", F.posexplode(sections).alias("section", "s")).select("doc_id", "section", "s.*")
