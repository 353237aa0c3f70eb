"""Operations on documents against brute force, over small made-up rows."""

import gc
import hashlib
import itertools
import random
import tracemalloc
import weakref
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dropsignal.llm import decontaminate, mixing, quality, repeats, sharding, simhash, toxicity

DOCS = "doc_id long, text string, lang string, source string"


def frame(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "s") for i, t in zip(ids, texts, strict=True)], DOCS)


def test_near_duplicates_match_all_pairs(spark):
    r = random.Random(1)
    base = [" ".join(r.choices("abcdefghij", k=60)) for _ in range(12)]
    texts = [*base, *(b + " k" for b in base), *(b.replace("a", "A") for b in base[:4]), None, "", " \n", "one", "one two"]
    rows = simhash.near_duplicates(frame(spark, texts), 3, 3).collect()

    def slow(text):
        words = (text or "").lower().split()
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: slow(t) for i, t in enumerate(texts)}
    assert {x.doc_id: x.print % 2**64 for x in rows} == prints
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    assert {x.doc_id: x.component_id for x in rows} == group


def test_close_pairs_of_dense_fingerprints(spark):
    r = random.Random(3)
    centre = r.getrandbits(63)
    values = {centre ^ sum(1 << b for b in r.sample(range(64), r.randrange(6))) for _ in range(150)}
    values = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    got = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "print long"), 3).distinct()
    slow = {(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) % 2**64).bit_count() <= 3}
    assert {tuple(x) for x in got.collect()} == slow


@pytest.mark.parametrize(("max_bits", "segments"), [(0, 2), (1, 2), (3, 2), (5, 2), (7, 4), (5, 4)])
def test_close_pairs_are_looked_up_from_one_side(spark, max_bits, segments):
    r = random.Random(7)
    centres = [0, 2**64 - 1, r.getrandbits(64)]
    values = {c ^ sum(1 << b for b in r.sample(range(64), r.randrange(5))) for c in centres for _ in range(40)}
    values = [v - 2**64 if v >= 2**63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in [*values, None]], "print long")
    slow = {(a, b) for a, b in itertools.product(values, values) if a < b and ((a ^ b) % 2**64).bit_count() <= max_bits}
    assert {tuple(x) for x in simhash.close_pairs(prints, max_bits, segments).collect()} == slow
    if (max_bits, segments) == (3, 2):
        # A segment with an odd number of bits set looks up its 32 neighbours, any other only itself.
        odd = sum((v >> i & 0xFFFFFFFF).bit_count() % 2 for v in values for i in (0, 32))
        looked_up = simhash.lookups(prints.where("print IS NOT NULL"), 1, 32)
        assert looked_up.count() == 2 * len(values) + 32 * odd


@pytest.mark.parametrize("max_strings", [repeats.MAX_STRINGS, 2, 0])
def test_repeats_are_cut_to_the_byte(spark, max_strings):
    r = random.Random(2)

    def some(n):
        return "".join(r.choice("abcdef ") for _ in range(n))

    p, q = some(260), some(130)
    texts = [some(300) + p + some(50), p, some(20) + p[30:200] + some(10), "a" * 500, "b" + "a" * 300 + "c", q + q + some(3) + q,
             "", None, "x" * 99, "x" * 100, "x" * 101, p + q, some(90) + q[20:] + some(20), p, q[:100], "é" * 80 + p[:120], "ab" * 400]
    ids = [i * 7 % len(texts) for i in range(len(texts))]
    got = {x[0]: tuple(x[1:]) for x in repeats.remove_repeats(frame(spark, texts, ids), max_strings).collect()}
    seen = set()
    for i, text in sorted(zip(ids, texts, strict=True), key=lambda x: x[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        runs = sum(1 for k, x in enumerate(gone) if x and not (k and gone[k - 1]))
        kept = bytes(c for c, x in zip(data, gone, strict=True) if not x)
        assert got[i] == (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())


def test_many_strings_around_one_passage(spark):
    """Windows over the edges of a passage that thousands of documents share."""
    r = random.Random(9)
    passage = "".join(r.choice("abcdef ") for _ in range(140))
    texts = ["".join(r.choices("xyz ", k=90)) + passage + "".join(r.choices("uvw ", k=90)) for _ in range(5000)]
    seen, removed = set(), {}
    for i, text in enumerate(texts):
        repeated = [at for at in range(len(text) - 99) if text[at : at + 100] in seen]
        seen.update(text[at : at + 100] for at in range(len(text) - 99))
        removed[i] = len({b for at in repeated for b in range(at, at + 100)})
    assert len(set(removed.values())) > 5
    assert {x.doc_id: x.n_removed for x in repeats.remove_repeats(frame(spark, texts)).collect()} == removed


def test_stretches_of_very_long_periodic_texts_are_bounded():
    for text in (b"a" * 3_000_000, b"abcdefg" * 400_000):
        gram, start, end, loops = repeats.stretches(text)
        assert start[0] == 0 and end[-1] == len(text) - 99 and (start[1:] == end[:-1]).all()
        assert (end - start).max() <= repeats.LONGEST and loops.mean() > 0.9
        assert len({text[a : b + 99] for a, b in zip(start.tolist(), end.tolist(), strict=True)}) < 20


def test_edit_distance_and_edited_items(spark):
    r = random.Random(5)
    for _ in range(200):
        item, text = r.choices(range(1, 4), k=r.randrange(1, 9)), r.choices(range(4), k=r.randrange(14))
        best = list(range(len(item) + 1))
        least = len(item)
        for word in text:
            row = [0]
            for i, mine in enumerate(item, 1):
                row.append(min(best[i] + 1, row[-1] + 1, best[i - 1] + (mine != word)))
            best, least = row, min(least, row[-1])
        assert decontaminate.closest_passage(np.array(item), np.array(text, dtype=int))[0] == least
    words = [f"w{i}" for i in range(300)]
    items = [" ".join(r.choices(words, k=r.randrange(12, 50))) for _ in range(30)]
    edited = []
    for item in items:
        passage = item.split()
        for _ in range(len(passage) // 10):
            passage[r.randrange(len(passage))] = "changed"
        edited.append("Before, this " + " ".join(passage).upper() + "! after")
    clean = [" ".join(r.choices(words, k=200)) for _ in range(30)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "the short one")], "item_id long, text string")
    found = decontaminate.contaminated(frame(spark, [*edited, *clean, None, "", "the short one"]), benchmark).collect()
    assert [tuple(x) for x in found if x.item_id == 99] == [(62, 99, 0, 3, 0)]
    found = [x for x in found if x.item_id != 99]
    assert all(x.doc_id == x.item_id and x.distance <= 0.2 * len(items[x.item_id].split()) for x in found)
    assert len({x.doc_id for x in found}) >= 28


def test_items_with_exactly_a_fifth_edited():
    r = random.Random(8)
    items = [[b"w%d" % r.randrange(2000) for _ in range(size)] for size in (10, 20, 25) for _ in range(20)]
    edited = []
    for item in items:
        changed = set(r.sample(range(len(item)), len(item) // 5))
        edited.append(b" ".join(b"changed" if at in changed else word for at, word in enumerate(item)))
    found = list(decontaminate.ItemIndex([(i, b" ".join(item)) for i, item in enumerate(items)]).search(edited))
    for size, start in ((10, 0), (20, 20), (25, 40)):
        hits = [i for i in range(start, start + 20) if any(m[0] == i and m[3] == size // 5 for m in found[i])]
        assert len(hits) >= 17


def test_one_block_of_items_is_indexed_at_a_time(spark, monkeypatch):
    alive, most, plain = [], [], decontaminate.ItemIndex

    def counted(block):
        gc.collect()
        index = plain(block)
        alive.append(weakref.ref(index))
        most.append(sum(x() is not None for x in alive))
        return index

    monkeypatch.setattr(decontaminate, "ItemIndex", counted)
    items = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(5)]
    docs = frame(spark, [*items, items[0] + " and " + items[4], "clean", None])
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontaminate.contaminated(docs, benchmark, 24).collect()
    assert sorted((x.doc_id, x.item_id) for x in found) == [*((i, i) for i in range(5)), (5, 0), (5, 4)]
    assert sorted(x.doc_id for x in decontaminate.without_matches(docs, benchmark, 24).collect()) == [6, 7]
    assert len(most) == 6 and max(most) == 1


def test_short_items_are_found():
    items = [b"Yes", b"the short one", b"one two three four five six", b" ?! ", None]
    texts = [b"yes, the SHORT one", b"the short two", b"so one two 3 four five six", b"one two 3 four 5 six", b"short one yes", b""]
    found = decontaminate.ItemIndex([*enumerate(items)]).search(texts)
    assert [{(m[0], m[3]) for m in x} for x in found] == [{(0, 0), (1, 0)}, set(), {(2, 1)}, set(), {(0, 0)}, set()]


def test_short_items_drop_no_documents(spark):
    benchmark = spark.createDataFrame([(1, "yes"), (2, "one two three four five six seven eight")], "item_id long, text string")
    docs = frame(spark, ["yes, of course", "one two three four 5 six seven eight yes", None, "clean"])
    assert [(x.doc_id, x.item_id) for x in decontaminate.contaminated(docs, benchmark).orderBy("doc_id", "item_id").collect()] == [(0, 1), (1, 1), (1, 2)]
    assert sorted(x.doc_id for x in decontaminate.without_matches(docs, benchmark).collect()) == [0, 2, 3]


def test_a_large_index_stays_small():
    r = random.Random(12)
    items = [(i, b" ".join(b"w%d" % r.randrange(30_000) for _ in range(40))) for i in range(5000)]
    tracemalloc.start()
    index = decontaminate.ItemIndex(items)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100_000_000 and [m[0] for m in next(index.search([items[77][1]]))] == [77]


def test_passages_match_an_exhaustive_search():
    """Every item against every document by its full edit distance, over a few common words."""
    r = random.Random(13)
    words = [b"w%d" % i for i in range(40)]
    items = [r.choices(words, k=r.randrange(1, 45)) for _ in range(60)]
    texts = []
    for item in items:
        copy = list(item)
        for _ in range(r.randrange(len(item) // 4 + 1)):
            copy[r.randrange(len(copy))] = r.choice(words)
        texts.append(r.choices(words, k=30) + copy + r.choices(words, k=30))
    number = {w: i for i, w in enumerate(words)}
    near = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            distance, _ = decontaminate.closest_passage(np.array([number[w] for w in item]), np.array([number[w] for w in text]))
            if 5 * distance <= len(item):
                near.add((d, i))
    found = decontaminate.ItemIndex([(i, b" ".join(item)) for i, item in enumerate(items)]).search([b" ".join(t) for t in texts])
    got = {(d, m[0]) for d, matches in enumerate(found) for m in matches}
    assert got <= near and len(got) >= 0.95 * len(near)


@pytest.mark.parametrize("size", [5, 7, 10, 20, 21, 59, 240, 500])
def test_items_of_every_length_are_found(size):
    r = random.Random(size)
    items = [[b"w%d" % r.randrange(3000) for _ in range(size)] for _ in range(100)]
    edited = []
    for item in items:
        copy = list(item)
        for _ in range(len(item) // 5):
            at, kind = r.randrange(len(copy)), r.randrange(3)
            copy[at : at + (kind != 0)] = [b"w%d" % r.randrange(3000)] * (kind != 1)
        edited.append(b"before " + b" ".join(copy) + b" after")
    found = list(decontaminate.ItemIndex([(i, b" ".join(item)) for i, item in enumerate(items)]).search(edited))
    assert sum(any(m[0] == i for m in found[i]) for i in range(100)) >= 95


def test_quality_measures(spark):
    text = "a b c d e f a b c d e x\n\nsame line\nsame line\n # $|é\x1cz"
    judged = quality.judge(text.encode(), None)
    assert judged["n_words"] == 18  # the control character before z separates no words
    assert (judged["n_repeat_words"], judged["n_dup_lines"], judged["n_symbols"]) == (10, 1, 3)
    assert judged["base_failed"] and not judged["kept"]
    prose = " ".join(f"the word{i} of and" for i in range(120))
    docs = [*[prose] * 20, " ".join(f"{i}#$%" for i in range(300)), None, "", "short text"]
    kept = {x.doc_id: x.kept for x in quality.judged(frame(spark, docs)).collect()}
    assert [i for i, k in kept.items() if k] == list(range(20))
    assert quality.distance(np.array([1.0, 0]), np.array([0, 2.0])) == pytest.approx(1)


def test_flow_repeats_as_little_as_it_can():
    patterns = {("a",): 4, ("a", "b"): 4, ("b",): 1}
    flow = mixing.cheapest_flow(patterns, {"a": 5, "b": 6})
    # b takes its own words and all shared ones before anything is read twice; one of b's
    # last two words costs a second reading either way.
    taken = {p: sum(n for (q, _), n in flow.items() if q == p) for p in patterns}
    cost = sum(sum(max(0, taken[p] - k * patterns[p]) for k in (1, 2)) for p in patterns)
    best = min(
        sum(sum(max(0, t - k * n) for k in (1, 2)) for t, n in zip((x, 5 - x + y, 6 - y), (4, 4, 1), strict=True))
        for x in range(6) for y in range(7) if x <= 12 and 5 - x + y <= 12 and 6 - y <= 3
    )
    assert cost == best
    assert sum(n for (_, s), n in flow.items() if s == "a") == 5 and sum(n for (_, s), n in flow.items() if s == "b") == 6
    assert mixing.capped_shares([1, 99], [1, 1]) == [3, 97]


def test_mix_meets_quotas_exactly(spark):
    r = random.Random(6)
    rows = [(i, r.randrange(40), sorted(r.sample(["a", "b", "c"], r.randrange(1, 4)))) for i in range(300)] + [(900, 5, [None]), (901, 0, ["z"])]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    quotas = {"a": 1500, "b": 4000, "c": 700, None: 12}
    plan = mixing.plan_mix(docs, quotas)
    taken = mixing.take(docs, plan).collect()
    sums, by_doc = {}, {}
    for x in taken:
        sums[x.source] = sums.get(x.source, 0) + (x.taken or 0)
        by_doc[x.doc_id] = by_doc.get(x.doc_id, 0) + (x.taken or 0)
    assert all(abs(sums[s] - q) <= 4 for s, q in quotas.items())
    assert all(by_doc[i] <= 3 * size for i, size, _ in rows)
    assert sorted(map(str, mixing.take(docs, plan).collect())) == sorted(map(str, taken))


def test_toxic_sentences_are_learned_from_document_labels(spark):
    # Made-up insults in made-up prose.
    r = random.Random(7)
    words = [f"w{i}" for i in range(200)]

    def text(toxic):
        sentences = [" ".join(r.choices(words, k=8)) for _ in range(6)]
        if toxic:
            sentences[2] += " " + r.choice(["blarg", "snork"])
        return ". ".join(sentences)

    labels = [int(i % 5 == 0) for i in range(600)]
    texts = [text(y) for y in labels]
    docs = frame(spark, [*texts, None, ""])
    marks = spark.createDataFrame([*enumerate(labels), (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train_beside_held_out(docs, marks)
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(model.score(texts[i]) >= 0.5) == labels[i] for i in held]) == 1
    start, end, _ = max(model.sentence_scores(texts[0]), key=lambda s: s[2])
    assert "blarg" in texts[0][start:end] or "snork" in texts[0][start:end]
    scores = docs.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    found = docs.select("text", toxicity.explained_toxicity(F.col("text"), model).alias("x")).collect()
    assert [x.x.score for x in found] == [x.s for x in scores] and found[-1].x.sentences == found[-2].x.sentences == []
    for row in found[: len(labels)]:
        sentences = [row.text[s.start : s.end] for s in row.x.sentences]
        assert len(sentences) == ("blarg" in row.text or "snork" in row.text)
        assert all("blarg" in s or "snork" in s for s in sentences)
    assert all(0 <= x.s <= 1 for x in scores) and scores[-1].s < 0.5
    assert toxicity.train(docs, marks.where("false")).score("anything") == 0


def test_few_toxic_documents_among_many(spark):
    # Made-up insults in made-up prose.
    r = random.Random(9)
    words = [f"w{i}" for i in range(200)]
    labels = [int(i % 40 == 0) for i in range(600)]
    texts = []
    for i, toxic in enumerate(labels):
        sentences = [" ".join(r.choices(words, k=8)) for _ in range(6)]
        if toxic:
            sentences[1] += " " + ["blarg", "snork"][i // 40 % 2]
        texts.append(". ".join(sentences))
    marks = spark.createDataFrame([*enumerate(labels)], "doc_id long, toxic int")
    for most in (600, 100):
        model = toxicity.train(frame(spark, texts), marks, most)
        assert {"blarg", "snork"} <= model.weights.keys()
        assert [int(model.score(t) >= 0.5) for t in texts] == labels


def test_shards_move_only_where_weights_change(spark):
    docs = frame(spark, [None, "", "é", *map(str, range(2000))], [None, *range(2002)]).withColumn("shard", F.lit("clash"))
    tree = sharding.even_tree(8)
    rows = sharding.place(docs, tree, sharding.with_new_shard(tree)).collect()
    for shard in range(8):
        slots = sorted(x.slot for x in rows if x.shard == shard)
        assert slots == list(range(len(slots))) and 180 < len(slots) < 330
    moved = [x for x in rows if x.grown_shard != x.shard]
    assert moved and all(x.grown_shard == 8 for x in moved)
    assert all(x.text_crc32 == zlib.crc32(b"") and x.size == 1 for x in rows if x.doc_id in (None, 0))
    # More weight for shard 0 draws documents into its region; elsewhere nothing moves.
    heavier = [x._replace(weight=2.0) if x.shard == 0 else x for x in tree]
    for x in sharding.place(docs, tree, heavier).collect():
        assert x.grown_shard == x.shard or x.grown_shard in (0, 1, 2, 3)


def test_rows_of_one_id_are_placed_by_many_tasks(spark):
    texts = [*["same"] * 5000, *(f"text {i}" for i in range(3000))]
    tree = sharding.even_tree(8)
    placed = sharding.place(frame(spark, texts, [None] * 8000), tree, tree)
    rows = placed.withColumn("task", F.spark_partition_id()).collect()
    assert len({x.shard for x in rows}) == 1 and sorted(x.slot for x in rows) == list(range(8000))
    assert sum(x.text_crc32 == zlib.crc32(b"same") for x in rows) == 5000
    tasks = [x.task for x in rows]
    assert max(map(tasks.count, set(tasks))) < 4000


def test_nothing_from_no_documents(spark):
    none = frame(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    tree = sharding.even_tree(8)
    assert simhash.near_duplicates(none, 3, 3).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert quality.judged(none).count() == 0
    assert decontaminate.contaminated(none, benchmark).count() == 0
    assert decontaminate.contaminated(frame(spark, ["text"]), benchmark).count() == 0
    assert sharding.place(none, tree, tree).count() == 0
    sized = none.select("doc_id", F.lit(1).cast("long").alias("size"), F.array("source").alias("sources"))
    assert mixing.take(sized, mixing.plan_mix(sized, {})).count() == 0
