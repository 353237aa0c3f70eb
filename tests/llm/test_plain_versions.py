"""Quality measures, tokens per line and dated URL lists against plain loops over small rows."""

import random
import re
from datetime import date, timedelta

from pyspark.sql import functions as F

from dropsignal.llm import quality, tokens, url_lists

WORD = r"[^\x20\x09-\x0D]+"


def odd_texts(count, seed):
    """Made-up scraps joined at random: repeated phrases and lines, symbols, odd spaces."""
    r = random.Random(seed)
    scraps = ["the cat sat on a mat ", "one two three four five ", "\n", "\n\n", "# ", "a|b ", "é ü ", "\t", "\x0b", "x" * 40, "same line\n", "\r\n", "😀 ", "  "]
    return [None, "", " ", "\n", *("".join(r.choices(scraps, k=r.randrange(1, 40))) for _ in range(count))]


def plain_quality(text):
    text = text or ""
    words = re.findall(WORD, text)
    inside = set()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    for i, window in enumerate(windows):
        if windows.count(window) > 1:
            inside.update(range(i, i + 5))
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)


def test_quality_measures_match_plain_loops(spark):
    texts = odd_texts(300, 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"lang": F.lit("en"), "v": F.lit("clash"), "n_words": F.lit(1)})
    got = {x.doc_id: x for x in quality.judged(docs).collect()}
    for i, text in enumerate(texts):
        x = got[i]
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words, x.base_failed) == plain_quality(text), text
        assert not (x.kept and x.base_failed)


def test_line_tokens_match_a_token_by_token_count(spark):
    texts = odd_texts(150, 4)
    vocabulary = tokens.read_vocabulary()
    encoding, _ = tokens._encoder(vocabulary)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"s": F.lit("clash"), "section": F.lit(7)})
    got = {}
    for x in tokens.count_by_section(docs, vocabulary).orderBy("doc_id", "section").collect():
        got.setdefault(x.doc_id, []).append((x.start, x.end, x.n_tokens, x.n_crossing))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        lines = [0, *(at + 1 for at, byte in enumerate(data) if byte == 10), len(data)]
        spans = [(a, b) for a, b in zip(lines, lines[1:], strict=False) if a < b] or [(0, 0)]
        counts, crossing, at = [0] * len(spans), [0] * len(spans), 0
        for token in encoding.encode_ordinary(text or ""):
            end = at + len(encoding.decode_single_token_bytes(token))
            shares = [max(0, min(end, b) - max(at, a)) for a, b in spans]
            owner = shares.index(max(shares))
            counts[owner] += 1
            crossing[owner] += sum(s > 0 for s in shares) > 1
            at = end
        assert got[i] == [(*span, n, c) for span, n, c in zip(spans, counts, crossing, strict=True)], text


def test_captures_match_a_search_of_all_entries(spark):
    r = random.Random(8)
    start = date(2024, 1, 1)
    domains = ["com", "a.com", "b.a.com", "x.org", "org"]
    entries = [(r.choice(domains), r.choice(["block", "allow", None]), start + timedelta(r.randrange(30))) for _ in range(60)]
    entries += [(None, "block", start), ("a.com", "block", None)]
    hosts = ["a.com", "b.a.com", "c.b.a.com", "aa.com", "x.org", "y.net", ""]
    captures = [(i, r.choice(hosts), start + timedelta(r.randrange(-3, 40))) for i in range(300)] + [(300, "a.com", None)]
    rows = spark.createDataFrame([(i, f"https://{h}/page" if h else None, d) for i, h, d in captures], "page_id long, url string, fetched_on date")
    got = {x.page_id: (x.verdict, x.domain, x.listed_on) for x in url_lists.judge_captures(
        rows.withColumn("entry", F.lit("clash")), spark.createDataFrame(entries, "domain string, verdict string, listed_on date")).collect()}

    def plain(host, day):
        for at in range(host.count(".") + 1) if host and day else ():
            domain = host.split(".", at)[-1]
            before = [(listed, verdict or "") for d, verdict, listed in entries if d == domain and listed and listed <= day]
            if before and max(before)[1]:
                return max(before)[1], domain, max(before)[0]
        return None, None, None

    assert got == {i: plain(host, day) for i, host, day in captures}
    assert len(set(got.values())) > 10
    none = spark.createDataFrame([], "domain string, verdict string, listed_on date")
    assert url_lists.judge_captures(rows.where("false"), none).count() == 0


def test_long_white_space_is_encoded_like_any_other():
    r = random.Random(4)
    vocabulary = tokens.read_vocabulary()
    encoding, lengths = tokens._encoder(vocabulary)
    for _ in range(300):
        text = "".join(r.choice([" ", "\n", "　", "\x1f", "a", "é", "1", "!"]) * r.randrange(1, 6) for _ in range(12))
        assert tokens.encode(encoding, text, 3).tolist() == encoding.encode(text)
    text = "word" + " " * 2_000_000 + "end"
    assert lengths[tokens.encode(encoding, text)].sum() == len(text)
