"""Dataset manifest, tokenizer alignment and personal data against plain versions of each."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from dropsignal.llm import alignment, merkle, private_data

DOCS = "doc_id long, text string, digest string, tree string, row string, spans string"


def frame(spark, texts, ids=None):
    """Rows with columns whose names the operators also use inside."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "d", "t", "r", "s") for i, t in zip(ids, texts, strict=True)], DOCS).repartition(3)


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def slow_tree(leaves):
    """Root, and for each leaf the siblings at every level."""
    nodes, place, paths = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for path, i in zip(paths, place, strict=True):
            path.append(("".join(nodes[i // 16 * 16 : i]), "".join(nodes[i + 1 : i // 16 * 16 + 16])))
        place = [i // 16 for i in place]
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def test_manifest_matches_a_plain_tree(spark):
    sizes = {None: 1, "": 2, "a": 16, "ä": 17, "b": 273, "B": 5}
    rows = [(name, i // 2 if name == "B" else i, f"{name}{i // 2 * 2}") for name, n in sizes.items() for i in range(n)]
    rows += [("copies", None, "same")] * 40 + [(f"s{i}", i, "x") for i in range(20)]
    frame = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "name string, id long, text string")
    leaf = merkle.record_digest(F.col("id"), F.col("text"))
    got = merkle.prove(frame, F.col("name"), F.col("id"), leaf, F.struct("name", "id")).withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()

    def slow_leaf(i, text):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))

    trees = {}
    for name, i, text in rows:
        trees.setdefault(name, []).append((-1 if i is None else i, slow_leaf(i, text)))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    lower = {name: slow_tree([leaf for _, leaf in sorted(trees[name])]) for name in names}
    root, upper = slow_tree([lower[name][0] for name in names])
    expected = Counter()
    for name, above in zip(names, upper, strict=True):
        for (i, leaf), path in zip(sorted(trees[name]), lower[name][1], strict=True):
            expected[name, None if i < 0 else i, leaf, lower[name][0], root, tuple(path + above)] += 1
    assert Counter((x.keep.name, x.keep.id, x.leaf, x.subroot, x.root, tuple(map(tuple, x.path))) for x in got) == expected
    assert {x.folded for x in got} == {root}
    changed = frame.limit(1).select(merkle.fold(F.lit(sha("other")), F.lit(None).cast("array<struct<left:string,right:string>>")))
    assert changed.first()[0] is None


def test_manifest_of_nothing(spark):
    empty = spark.createDataFrame([], "name string, id long")
    assert merkle.prove(empty, F.col("name"), F.col("id"), F.lit("x"), F.lit(1)).count() == 0


ODD_TEXTS = [
    None, "", " ", "The cat sat on the mat.", "The cat sat on the mat.", "aaaa aaa aa a", "naïve café – “quoted”", "日本語のテキスト", "😀😃 ok",
    "tabs\tand\nlines\r\n", "  two  spaces  ", "a▁b", "<|endoftext|> and <s> are plain text here", "x" * 5000, "0123456789 " * 300, "\x00 nul", "ﬁ ligature",
]


def test_alignment_matches_all_overlaps(spark):
    files = alignment.read_tokenizers()
    ours = tokenizers.Tokenizer.from_str(files.a.decode())
    ours.encode_special_tokens = True
    theirs = sentencepiece.SentencePieceProcessor(model_proto=files.b)
    symbols = alignment._byte_symbols()

    def ends(tokens):
        at = 0
        for token in tokens:
            at += len(token)
            yield at

    def piece(i):
        name = theirs.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if theirs.is_byte(i) else name.replace("▁", " ").encode()

    documents, counts = [], Counter()
    for text in ODD_TEXTS:
        a, b = ours.encode(" " + (text or ""), add_special_tokens=False).ids, theirs.encode(text or "")
        a_bytes, b_bytes = [bytes(symbols[c] for c in ours.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            documents.append((0, 0, [], ""))
            continue
        a_ends, b_ends = list(ends(a_bytes)), list(ends(b_bytes))
        links = [(i, j) for i, e, x in zip(a, a_ends, a_bytes, strict=True) for j, f, y in zip(b, b_ends, b_bytes, strict=True)
                 if e - len(x) < f and f - len(y) < e] if len(a) < 2000 else []
        groups, at = [], 0
        for cut in sorted({*a_ends} & {*b_ends}):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, stops, strict=True) if at < e <= cut) for ids, stops in ((a, a_ends), (b, b_ends))))
            at = cut
        documents.append((len(a), len(b), links, ";".join(groups)))
        counts.update(links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    got = {x.doc_id: x for x in alignment.align_documents(frame(spark, ODD_TEXTS), files).collect()}
    assert len(got) == len(ODD_TEXTS)
    assert sum(d[0] > 0 for d in documents) > 8 and sum(d[0] == 0 for d in documents) > 2
    for i, (n_a, n_b, links, groups) in enumerate(documents):
        x = got[i]
        assert (x.n_a, x.n_b, x.n_links) == (n_a, n_b, len(links)), ODD_TEXTS[i]
        assert x.groups_sha256 == (sha(groups) if groups else "") and x.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (x.count_sum, x.n_best) == (sum(counts[k] for k in links), sum(counts[k] == most[k[1]] for k in links))


def test_alignment_joins_rare_pairs(spark, monkeypatch):
    """Pairs looked up by a join give the same sums as pairs looked up in memory."""
    texts = frame(spark, [f"{t} {i}" for i in range(5) for t in ODD_TEXTS[3:13]])
    files = alignment.read_tokenizers()
    whole = alignment.align_documents(texts, files).collect()
    monkeypatch.setattr(alignment, "COMMON_PAIRS", 3)
    assert sorted(alignment.align_documents(texts, files).collect()) == sorted(whole)
    assert alignment.align_documents(texts.where("false"), files).count() == 0


def test_both_encoders_agree(monkeypatch):
    tools = alignment.aligner(alignment.read_tokenizers())
    assert tools._fast
    texts = [t for t in ODD_TEXTS if t] + [" " * 1_200_000 + "x"]
    texts += ["".join(f" {chr(c)}a1{chr(c)}{chr(c)}! " for c in range(at, at + 500)) for at in range(1, 0xD000, 500)]
    fast = [tools._encode_a(t) for t in texts]
    monkeypatch.setattr(alignment, "FAST_CHARS", 0)
    assert fast == [tools._encode_a(t) for t in texts]


# Plain forms of the four strict patterns.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def fits(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == "card":
            doubled = "".join(str(int(c) * 2 % 10 + int(c) * 2 // 10) if i % 2 else c for i, c in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0
        return {"email": True, "ip": all(int(p) < 256 for p in match.split(".")) if kind == "ip" else True, "phone": 9 <= len(digits) <= 15}[kind]

    found = [(m.start(), k, m.end(), name) for k, (name, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if fits(name, m[0])]
    return [(start, end, name) for start, _, end, name in sorted(found)]


def test_strict_finds_match_plain_patterns(spark):
    # Made-up scraps of addresses and numbers, joined at random.
    scraps = ["a@b.c", "@", ".", "1", "22", "255", "4111 1111 1111 1111", "+1", "(", "-", " ", "x", "%", "é", "\n", "1.2.3.4", "a-", "+", "😀", "_b"]
    r = random.Random(5)
    texts = ["".join(r.choices(scraps, k=r.randrange(1, 30))) for _ in range(1500)] + [None, "", "a@b.c", "a@b.c"]
    long = ["a" * 200_000, "1" * 200_000, "+1" + "(" * 200_000, "1 " * 100_000, "a@" * 100_000, ".1" * 40_000]
    got = {x.doc_id: [(s.start, s.end, s.kind) for s in x.spans if not s.by_context] for x in private_data.find_private_data(frame(spark, texts + long)).collect()}
    # The plain patterns would take hours over the long texts, whose finds are plain to see.
    addresses = [(i * 8 + 1, i * 8 + 8, "ip") for i in range(10_000)]
    assert got == dict(enumerate([*map(plain_spans, texts), *[[]] * 5, addresses]))


def test_context_reveals_unseen_identifiers(spark):
    # Made-up numbers and addresses. The patterns "call me" and "my cell:" lead to phone numbers without a country code.
    texts = [f"Well, call me +1 202 555 01{i:02}." for i in range(90)]
    texts += [f"If late call me 555-02{i:02}7 tonight" for i in range(10)]
    texts += [f"so my cell: 555-02{i:02}7" for i in range(10)] + ["so my cell: 030 5550 777, ok"]
    texts += [f"order number 77{i}55{i}" for i in range(10, 30)] + ["in the year 12345", "call me 5 times", "call me maybe"]
    texts += ["order number +1 202 555 0199"] * 50  # copies prove nothing
    got = {x.doc_id: [texts[x.doc_id][s.start : s.end] for s in x.spans if s.by_context and s.kind == "phone"]
           for x in private_data.find_private_data(frame(spark, texts)).collect()}
    found = {i: x for i, x in got.items() if x}
    assert found == {i: [f"555-02{i % 10:02}7"] for i in range(90, 110)} | {110: ["030 5550 777"]}


def test_no_documents_have_no_private_data(spark):
    assert private_data.find_private_data(frame(spark, ["a@b.c"]).where("false")).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_every_document_is_answered(spark, data_root, name):
    docs = spark.read.parquet(os.path.join(data_root, name, "documents.parquet"))
    spans = {(x.doc_id, tuple((s.start, s.end, s.kind) for s in x.spans if not s.by_context)) for x in private_data.find_private_data(docs).collect()}
    assert spans == {(x.doc_id, tuple(plain_spans(x.text))) for x in docs.select("doc_id", "text").collect()}
