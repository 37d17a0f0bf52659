"""Corpus operators against brute force on small rows, odd ones included (all texts are made up for the tests)."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import decontaminate, graph, language_model, languages, licenses, lines, neardup, packing, quality, substrings, vectors

DOCS = "doc_id long, text string, lang string, source string, n_words string"
RNG = random.Random(4)
VOCABULARY = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 7))) for _ in range(400)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts():
    base, long = prose(120, 1), prose(6000, 2)
    changed = base.split()
    changed[40] = "other"
    return [base, base, " ".join(changed), base.upper(), prose(90, 3) + "\n" + prose(60, 4), prose(60, 4) + " " + prose(80, 5), long,
            long[:20000] + " end", "", None, "  \n\t ", "one", "one", "two words", "é ü ñ", "a,b;c", "x " * 700, prose(130, 6)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "xx" if k % 2 else "yy", f"s{k % 3}", "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_passages_match_brute_force(spark, docs, texts, empty):
    items = [(1, prose(120, 1)[30:400]), (2, "two words"), (3, None), (None, "one"), (5, ""), (2, "two words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for i, t in items:
        w = split(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add(i)
    for block in (50_000, 7):  # one automaton, or several
        found = {r["kept"]["doc_id"]: r for r in decontaminate.find_passages(docs, benchmark, block_windows=block).collect()}
        assert len(found) == len(texts)
        for i, t in enumerate(texts):
            w, hit, ids = split(t), set(), set()
            for size in {len(x) for x in windows}:
                for k in range(len(w) - size + 1):
                    if tuple(w[k : k + size]) in windows:
                        hit |= set(range(k, k + size))
                        ids |= windows[tuple(w[k : k + size])]
            r = found[i]
            assert (r["n_words"], r["n_hit"], r["items"]) == (len(w), len(hit), sorted(str(x) for x in ids if x is not None))
            if hit:
                start, end = r["spans"][0]
                assert split(t[start:end])[0] == w[min(hit)]
    assert found[0]["kept"]["n_words"] == "clash"
    assert decontaminate.find_passages(empty, benchmark).count() == 0
    assert decontaminate.find_passages(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def components_of(links, ids):
    label = {i: i for i in ids}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            return label


def test_near_duplicates_match_brute_force(docs, texts, empty):
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = components_of(links, range(len(sets)))
    found = {r["id"]: r for r in neardup.near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == want
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (want[i] == i) for i, r in found.items())
    assert neardup.near_duplicates(empty).count() == 0


def test_sketch_estimates_similarity():
    values = np.random.default_rng(1).integers(0, 2**63, 3000).astype(np.uint64)
    a, b = neardup.sketch(values[:2000]), neardup.sketch(values[500:2500])  # 1500 of 2500 shared
    near = neardup.similarity(np.array([(a > b).sum()]), np.array([(a < b).sum()]), np.array([2000]), np.array([2000]))
    assert abs(near[0] - 0.6) < 0.08
    assert (np.maximum(a, b) == neardup.sketch(values[:2500])).all()  # registers merge


def test_near_duplicates_of_all_texts_of_an_id(spark):
    one, two = prose(200, 21), prose(200, 22)
    rows = [(7, one), (7, two), (20, one + " end"), (21, two + " end"), (30, prose(200, 23))]
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["id"], r["component_id"]) for r in found) == [(7, 7), (7, 7), (20, 7), (21, 7), (30, 30)]


def test_template_pages_and_pairs_near_the_threshold(spark):
    """Pages that share 300 of 400 words cost in proportion to their number; near pairs among them are found."""
    word = lambda k: f"w{k}"
    frame = " ".join(map(word, range(300)))

    def pages(n):
        return [(k, frame + " " + " ".join(word(1000 + 100 * k + j) for j in range(100))) for k in range(n)]

    def near(k, text, changed):  # the last words differ: similarity (396 - changed) / (396 + changed)
        return 10_000 + k, " ".join([*text.split()[:-changed], *(f"x{k}n{j}" for j in range(changed))])

    def work(n):
        table = spark.createDataFrame(pages(n), "doc_id long, text string")
        own = neardup._sketches(table, "text", "doc_id").select("id", "n_shingles", "registers").cache()
        tasks = neardup._band_tasks(neardup._bands(own), own.select("id", F.col("id").alias("component_id")))
        return tasks.count(), neardup._apart(tasks, own, 0.75).count()

    (few, _), (many, pairs) = work(300), work(600)
    assert many < 2.5 * few and pairs < 1200  # of 179,700 pairs
    rows = pages(300)
    planted = [near(k, rows[k][1], 50 + k % 7) for k in range(60)]  # similarities of 0.75 (56 words) to 0.78
    sets = {i: shingles(t) for i, t in planted + rows[:60]}
    links = [(k, 10_000 + k) for k in range(60) if 100 * len(sets[k] & sets[10_000 + k]) >= 75 * len(sets[k] | sets[10_000 + k])]
    assert 50 < len(links) < 61
    found = neardup.near_duplicates(spark.createDataFrame(rows + planted, "doc_id long, text string")).collect()
    assert {r["id"]: r["component_id"] for r in found} == components_of(links, [i for i, _ in rows + planted])


def test_large_bands_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 3)
    ids = range(10)
    own = spark.createDataFrame([(k, 400 + k, bytes(neardup.REGISTERS)) for k in ids], "id long, n_shingles long, registers binary")
    shared = spark.createDataFrame([(b, k) for b in (1, 2) for k in ids] + [(3, 0), (3, 1)], "band long, id long")
    tasks = neardup._band_tasks(shared, spark.createDataFrame([(k, k % 5) for k in ids], "id long, component_id long"))
    pairs = {(r["a"], r["b"]) for r in neardup._apart(tasks, own, 0.75).collect()}
    assert pairs == {(a, b) for b in range(5) for a in range(b)}


def test_one_text_of_each_group_stays(spark):
    one, two = prose(200, 21), prose(200, 22)
    rows = [(7, one, "a"), (7, two, "b"), (3, one, "c"), (7, two, "b"), (9, None, "d"), (9, "", "e"), (None, one, "f"), (8, two + " end", "g")]
    found = neardup.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, row string")).collect()
    assert sorted(r["row"] for r in found) == ["b", "c", "d", "e", "f"]
    assert neardup.one_of_each_group(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bands_miss_hardly_any_pair():
    # registers of equally large sets with similarity 0.75: the chance that one is greater, for each side
    apart = -np.log1p(-0.5 * (1 - 0.75) * (neardup.BASE - 1) / neardup.BASE) / np.log(neardup.BASE)
    assert (1 - (1 - 2 * apart) ** neardup.BAND) ** neardup.BANDS < 3e-5


def test_components(spark):
    edges = [(5, 4), (4, 3), (3, 9), (7, 8), (8, 8), (10, 11), (11, 12), (12, 13), (13, 2)]
    found = {r["id"]: r["component_id"] for r in graph.components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {3: 3, 4: 3, 5: 3, 9: 3, 7: 7, 8: 7, 2: 2, 10: 2, 11: 2, 12: 2, 13: 2}


def test_repeats_match_brute_force(docs, texts, empty):
    bodies = [(t or "").encode() for t in texts]
    count = collections.Counter(b[p : p + 200] for b in bodies for p in range(len(b) - 199))
    found = {r["doc_id"]: r for r in substrings.remove_repeats(docs).collect()}
    for i, b in enumerate(bodies):
        gone = bytearray(len(b))
        for p in range(len(b) - 199):
            if count[b[p : p + 200]] > 1:
                gone[p : p + 200] = b"\1" * 200
        rest = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        assert (found[i]["n_removed"], found[i]["kept_sha256"]) == (sum(gone), hashlib.sha256(rest).hexdigest())
        assert found[i]["n_spans"] == len(bytes(gone).replace(b"\0", b" ").split())
    assert substrings.remove_repeats(empty).count() == 0


def test_front_coded_runs_merge_in_order():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(n)) for n in (0, 1, 40, 25, 60)]
    order = list(substrings.merge([substrings.decode(*substrings.encode(r)) for r in runs]))
    rest, last = [iter(r) for r in runs], b""
    for run, shared in order:
        value = next(rest[run])
        assert value >= last and shared == len(os.path.commonprefix([value, last]))
        last = value
    assert len(order) == sum(map(len, runs))


def test_boilerplate_lines(spark, empty):
    rows = [(k, f"{prose(20, k)}\nShare this page\n{'copied line' if k < 30 else prose(9, k)}", None, f"site{k % (12 if k else 1)}", "") for k in range(60)]
    rows += [(100 + k, "whole text copied\neverywhere", None, f"site{k}", "") for k in range(12)] + [(None, None, None, None, None), (7, "", None, "s", None)]
    found = lines.remove_boilerplate(spark.createDataFrame(rows, DOCS), min_sites=10, min_texts=25).collect()
    texts = {r["kept"]["doc_id"]: r["text"] for r in found if r["kept"]["doc_id"] != 7}
    assert len(found) == len(rows) and texts[None] is None and texts[100] == "whole text copied\neverywhere"
    assert texts[3] == prose(20, 3) and texts[40] == f"{prose(20, 40)}\n{prose(9, 40)}"
    assert lines.remove_boilerplate(empty).count() == 0


def test_boilerplate_of_any_length_in_few_texts(spark):
    footer = prose(60, 77)  # one line of over 160 characters
    rows = [(k, f"{prose(20, k)}\n{footer}\nShare this page", None, f"site{k}", "") for k in range(12)]
    found = lines.remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["kept"]["doc_id"]: r["text"] for r in found} == {k: prose(20, k) for k in range(12)}


def test_boilerplate_matches_brute_force(spark):
    rng = random.Random(8)
    ends = ["", "\r", " \t", "\r"]  # half of the lines have Windows line ends
    rows = [(k, "\n".join(f"line {int(rng.expovariate(0.1))}{rng.choice(ends)}" for _ in range(12)), None, f"site{rng.randint(0, 17)}", "") for k in range(150)]
    rows += rows[:20]
    sites, bodies = collections.defaultdict(set), collections.defaultdict(set)
    for _, text, _, site, _ in rows:
        for line in text.split("\n"):
            sites[line.strip()].add(site)
            bodies[line.strip()].add(text)
    shared = {x for x in sites if len(sites[x]) >= 10 and len(bodies[x]) >= 10}
    assert 10 < len(shared) < len(sites) - 10
    found = lines.remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()
    want = [(k, "\n".join(x for x in text.split("\n") if x.strip() not in shared)) for k, text, *_ in rows]
    assert sorted((r["kept"]["doc_id"], r["text"]) for r in found) == sorted(want)


def test_licenses(spark, empty):
    rows = ["Released under the MIT License. mit license", "see CC BY-NC", "Licensed under CC BY-NC 4.0.", "mit\nlicense", "All rights reserved.", None, "", "the license of a mit student"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), keep=["doc_id"]).collect()
    got = {r["kept"]["doc_id"]: (r["places"], r["labels"], r["score"]) for r in found}
    assert got == {0: ([3, 5], ["mit"], 1.0), 1: ([1], ["cc-by"], 1.0), 2: ([2], ["cc-by", "cc-by-nc"], 1.0), 3: ([0], ["mit"], 1.0),
                   4: ([], ["reserved"], 1.0), 5: ([], [], 0.0), 6: ([], [], 0.0), 7: ([], [], 0.0)}
    assert licenses.find_licenses(empty).count() == 0


def test_wrapped_license_notices(spark):
    import textwrap

    whole = {label: max((n for x, n in licenses.NOTICES if x == label), key=len) for label in ("mit", "bsd", "apache", "gpl", "mpl")}
    rows = [(label, prose(300, 1) + "\n\n" + textwrap.fill(n, 50, initial_indent=" * ", subsequent_indent=" * ") + "\n" + prose(90, 2)) for label, n in whole.items()]
    rows += [("opening", "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\ndocumentation files"),
             ("scattered", f"all {prose(50, 3)} rights {prose(50, 4)} reserved"), ("split", "All rights\nreserved.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "name string, text string"), keep=["name"]).collect()
    got = {r["kept"]["name"]: {x["label"] for x in r["notices"] if x["share"] == 1} for r in found}
    assert got == {label: {label} for label in whole} | {"opening": {"mit"}, "scattered": set(), "split": {"reserved"}}


def test_languages_on_held_out_text(spark, empty):
    say = {"en": "the house and garden were with green trees", "de": "das haus und der garten mit den bäumen waren"}
    rows = [(k, " ".join(random.Random(k).choices(say[x].split(), k=12)), x) for k in range(40) for x in say]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(1, "greener gardens withe"), (2, "bäume gartens derer"), (3, "12 !"), (4, None), (5, "")]
    found = {r["kept"]["doc_id"]: r for r in languages.identify(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert [found[k]["lang_pred"] for k in range(1, 6)] == ["en", "de", "und", "und", "und"]
    none = languages.train(empty)
    assert languages.identify(spark.createDataFrame(odd, "doc_id long, text string"), none).where("lang_pred = 'und'").count() == 5


def test_small_languages_keep_their_words(spark):
    large = [(k, " ".join(f"{a}{b}" for a in prose(40, k).split() for b in "xyz"), "large") for k in range(60)]
    small = [(100 + k, "kuu puu suu luu", "small") for k in range(2)]
    model = languages.train(spark.createDataFrame(large + small, "doc_id long, text string, lang string"), max_entries=50)
    assert {(0, w) for w in ("kuu", "puu", "suu", "luu")} <= set(model.rows) and sum(size == 0 for size, _ in model.rows) == 50


def test_quality_on_held_out_text(spark, empty):
    text = lambda k: prose(60, k) if k % 3 else " ".join(w.upper() + "!!" for w in prose(60, k).split())
    docs = spark.createDataFrame([(k, text(k)) for k in range(150)] + [(200, None), (201, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(100)] + [(5, None)], "doc_id long, quality int")
    scores = {r["kept"]["doc_id"]: r["score"] for r in quality.grade(docs, quality.train(docs, labels)).collect()}
    assert all((scores[k] >= 0.5) == (k % 3 > 0) for k in range(100, 150)) and 0 <= scores[200] == scores[201] <= 1
    assert quality.grade(empty, quality.train(empty, labels)).count() == 0


def test_language_model_frequencies(spark, docs, texts, empty):
    model, counts = language_model.train(docs)
    count = collections.Counter(w for t in texts for w in [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), " "])
    found = {r["kept"]["doc_id"]: r for r in language_model.score(docs, model, counts, keep=["doc_id"]).collect()}
    room = sum(count.values()) + 0.5 * (len(count) + 1)
    for i, t in enumerate(texts):
        words = [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), " "]
        assert found[i]["n_tokens"] == found[i]["n_known"] == len(words) and found[i]["score"] < 0
        assert found[i]["base_score"] == pytest.approx(sum(np.log10((count[w] + 0.5) / room) for w in words))
    assert language_model.score(docs, *language_model.train(empty)).where("n_known > 0").count() == 0


def test_language_model_counts_tokens_beyond_the_broadcast_ones(docs, monkeypatch):
    def scores():
        found = language_model.score(docs, *language_model.train(docs), keep=["doc_id"])
        return {r["kept"]["doc_id"]: (r["n_known"], r["base_score"], r["score"]) for r in found.collect()}

    every = scores()
    monkeypatch.setattr(language_model, "HEAD", 60)
    few = scores()
    assert few.keys() == every.keys() and all(few[k] == pytest.approx(every[k]) for k in every)


def test_expected_classes_are_summed_over_all_tokens(spark):
    texts = [np.random.default_rng(k).integers(0, 1 << 32, 40_000 * k + 3, np.uint32) for k in range(3)]  # one is longer than a block
    count = np.array([9, 7, 5])
    model = language_model.TokenModel(texts[0].astype(np.uint64), count, 21, 3, np.full(language_model.SHARED, 2), np.ones(language_model.SHARED))
    model.weights = np.random.default_rng(1).normal(size=model.weights.shape).astype(np.float32)
    codes = spark.createDataFrame([(bytearray(t.tobytes()),) for t in texts], "codes binary").coalesce(1)
    got = language_model._gradients(codes, spark.sparkContext.broadcast(model), expected=True)
    want = np.zeros(got.shape)
    for t in texts:
        rows = model.features(t.astype(np.uint64))
        for k in range(language_model.FEATURES):
            np.add.at(want, rows[:, k], model.chances(rows))
    assert np.allclose(got, want, rtol=1e-4, atol=1e-4)


def test_language_model_tells_frequent_tokens_apart(spark):
    words = [f"{x}{y}ing" for x in "bdfk" for y in "aeioux"]  # 24 tokens with one ending, always in this order
    rows = [(k, " ".join(words * 250)) for k in range(8)]
    cycle = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score(cycle, *language_model.train(cycle)).first()
    assert found["score"] - found["base_score"] > 1.2 * found["n_tokens"]  # of log10(24) = 1.38


def test_packing_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        content = file.read()
    tokenizer, pieces = Tokenizer.from_str(content), packing.pack(packing.cut(docs, content)).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in pieces:
        by_doc[r["doc_id"]].append((r["start"], r["length"], r["doc_tokens"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        size = len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1
        at = 0
        for start, length, total in sorted(by_doc[i]):
            assert start == at and total == size
            at += length
        assert at == size
    for own in by_sequence.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert packing.pack(packing.cut(empty, content)).count() == 0


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 24))
    rows = np.concatenate([base, base[:20] + 0.05 * rng.normal(size=(20, 24)), base[:5] * 3])
    labels = [int(k % 2) for k in range(40)] + [int(k % 2) for k in range(20)] + [0] * 5
    table = [(k, v.tolist(), x) for k, (v, x) in enumerate(zip(rows, labels, strict=True))]
    odd = [(100, None, 1), (101, [0.0] * 24, 1), (102, [float("nan")] * 24, 1), (103, rows[0].tolist(), None), (104, [], 1), (105, [None, 1.0], 1)]
    schema = "vec_id long, embedding array<double>, label int"
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)[None])
    np.fill_diagonal(near, False)
    want = components_of(zip(*np.nonzero(near), strict=True), range(len(rows)))
    found = {r["id"]: r for r in vectors.near_duplicates(spark.createDataFrame(table + odd, schema)).collect()}
    assert all(found[k]["n_links"] == near[k].sum() and found[k]["component_id"] == want[k] for k in range(len(rows)))
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k, *_ in odd)
    assert vectors.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_token_ids_of_runs_are_those_of_the_text():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer, ids, rng = Tokenizer.from_str(content), packing.TokenIds(content), random.Random(5)
    letters = "abcdEFG 's't'RE 0179.,!?-'\n\t\x1c\x85 ÉéßñİıªſǅȺ½²̱́H日本ΣσςЖж 😀"
    odd = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000)]
    odd += ["I'm don't WE'LL rock'n'roll ...'s", "a<|endoftext|>b <|EndOfText|>", "É".join("Hhé") + " H̱", ""]
    for text in odd:
        assert np.frombuffer(ids.of(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
