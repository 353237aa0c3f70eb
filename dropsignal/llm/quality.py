"""Quality rules that compare each document with the language it is written in.

Two histograms describe a document: how often each class of character occurs, and how
often each of the language's commonest words does. Their Jensen-Shannon distance from the
same histograms over the whole language tells prose from lists, tables, code and text in
another language. Short documents are noisy, so each distance counts from a minimum length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropsignal.workers import ship_package

SYMBOLS = "#*$%&|<>"
MIN_WORDS, REPEAT_WINDOW, MAX_REPEAT_PERCENT = 10, 5, 20
COMMON_WORDS = 100
# Distances above these reject a document, if it has at least so many characters or words.
MAX_CHARACTER_DISTANCE, MIN_CHARACTERS = 0.22, 200
MAX_WORD_DISTANCE, MIN_COMPARED_WORDS = 0.5, 80

CLASSES = ("small", "capital", "digit", "space", "sentence", "symbol", "other")
# Class of each byte; the bytes of a letter beyond ASCII count as "other".
_CLASS_OF = np.array(
    [0 if 97 <= c <= 122 else 1 if 65 <= c <= 90 else 2 if 48 <= c <= 57 else 3 if c in b" \t\n\r\x0b\x0c"
     else 4 if c in b".,;:!?'\"-()" else 6 if c >= 128 else 5 for c in range(256)]
)


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, 0 (alike) to 1 (disjoint)."""
    p, q = p / p.sum(), q / q.sum()
    middle = (p + q) / 2
    terms = [x[x > 0] * np.log2(x[x > 0] / middle[x > 0]) for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(t.sum() for t in terms) / 2)))


def character_classes(text: bytes) -> np.ndarray:
    return np.bincount(_CLASS_OF[np.frombuffer(text, np.uint8)], minlength=len(CLASSES)).astype(float)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for at, seen in enumerate(windows):
        if counts[seen] > 1:
            covered += at + window - max(at, end)
            end = at + window
    return covered


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    return len(lines) - len(set(lines))


@dataclass(frozen=True)
class Language:
    """What is usual in one language: character classes, and the commonest words with the
    number of all other words last."""

    classes: np.ndarray
    words: dict[bytes, int]
    counts: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and character classes of each batch by language, summed before the shuffle.
    Class ``len(CLASSES)`` holds the number of words."""
    types = [pa.string(), pa.binary(), pa.int32(), pa.int64()]
    for batch in batches:
        words: dict[str | None, Counter] = {}
        classes: dict[str | None, np.ndarray] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words.setdefault(lang, Counter()).update((text or b"").split())
            classes[lang] = classes.get(lang, 0) + character_classes(text or b"")
        rows = [(lang, w, None, n) for lang, counts in words.items() for w, n in counts.items()]
        for lang, counts in classes.items():
            rows += [(lang, None, i, int(n)) for i, n in enumerate([*counts, words[lang].total()])]
        columns = zip(*rows, strict=True) if rows else [()] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["lang", "word", "class", "n"])


def measure_languages(docs: DataFrame) -> dict[str | None, Language]:
    """Histograms of every value of ``lang``, null included, over all ``docs``.

    Languages are assumed few; each sends its ``COMMON_WORDS`` commonest words and its
    class totals to the driver.
    """
    ship_package(docs.sparkSession)
    counts = (
        docs.select("lang", F.encode("text", "UTF-8").alias("text"))
        .mapInArrow(_count, "lang string, word binary, class int, n long")
        .groupBy("lang", "word", "class").agg(F.sum("n").alias("n"))
    )
    common = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    words = counts.where("word is not null").withColumn("rank", F.row_number().over(common)).where(F.col("rank") <= COMMON_WORDS)
    totals: dict[str | None, np.ndarray] = {}
    for x in counts.where("word is null").collect():
        totals.setdefault(x.lang, np.zeros(len(CLASSES) + 1))[x["class"]] = x.n
    found: dict[str | None, list] = {lang: [] for lang in totals}
    for x in words.collect():
        found[x.lang].append((x["rank"] - 1, bytes(x.word), x.n))
    return {
        lang: Language(total[:-1], {w: i for i, w, _ in rows},
                       np.array([n for _, _, n in sorted(rows)] + [total[-1] - sum(n for _, _, n in rows)], float))
        for lang, total in totals.items() for rows in [found[lang]]
    }


def judge(text: bytes | None, language: Language | None) -> dict:
    """All measures and verdicts for one UTF-8 text. A null text counts as empty."""
    text = text or b""
    words = text.split()
    spaces = sum(map(text.count, (b" ", b"\t", b"\n", b"\r", b"\x0b", b"\x0c")))
    inner = len(text.decode(errors="replace")) - spaces
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    by_class = by_word = None
    if language is not None and words:
        if inner + spaces >= MIN_CHARACTERS:
            by_class = distance(character_classes(text), language.classes)
        if len(words) >= MIN_COMPARED_WORDS:
            counts = np.zeros(len(language.counts))
            seen = Counter(words)
            for word in language.words.keys() & seen.keys():
                counts[language.words[word]] = seen[word]
            counts[-1] = len(words) - counts.sum()
            by_word = distance(counts, language.counts)
    unlike = (by_class or 0) > MAX_CHARACTER_DISTANCE or (by_word or 0) > MAX_WORD_DISTANCE
    return {
        "n_words": len(words), "word_chars": inner, "n_symbols": sum(text.count(c.encode()) for c in SYMBOLS),
        "n_dup_lines": duplicate_lines(text), "n_repeat_words": repeats, "base_failed": failed,
        "kept": not failed and not unlike, "character_distance": by_class, "word_distance": by_word,
    }


def verdicts(text: Column, lang: Column, languages: dict[str | None, Language]) -> Column:
    """``judge`` of every text against its own language. A language that was not measured
    has no distances, so only the base rules apply. Distances are null where a document is
    too short for them."""

    @F.arrow_udf(
        "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
        "base_failed:boolean,kept:boolean,character_distance:double,word_distance:double>"
    )
    def run(texts: pa.Array, langs: pa.Array) -> pa.Array:
        kinds = {"base_failed": pa.bool_(), "kept": pa.bool_(), "character_distance": pa.float64(), "word_distance": pa.float64()}
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *kinds]
        return pa.array([judge(t, languages.get(x)) for t, x in zip(texts.cast(pa.binary()).to_pylist(), langs.to_pylist(), strict=True)],
                        pa.struct([(n, kinds.get(n, pa.int64())) for n in names]))

    return run(text, lang)


def judged(docs: DataFrame, languages: dict[str | None, Language] | None = None) -> DataFrame:
    """``doc_id`` and the measures of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Without ``languages``, the documents themselves are the reference. Repeated rows are
    judged alike; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    languages = measure_languages(docs) if languages is None else languages
    return docs.select("doc_id", verdicts(F.col("text"), F.col("lang"), languages).alias("v")).select("doc_id", "v.*")
