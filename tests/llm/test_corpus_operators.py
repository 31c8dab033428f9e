"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score string"


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, repeated words, empty and null texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, original = text(60), text(150)
    out = [None, "", " \n", "x", "a b", original, original, "Zz " * 60, text(3000)]
    for _ in range(8):
        words = original.split()
        words[rng.randrange(150)] = "changed"
        out += [" ".join(words), text(20) + "\n" + passage + "  " + text(30), text(rng.randint(1, 80))]
    return [(i * 3, t, "en", f"s{i % 4}" if i % 5 else None, "kept") for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_substrings(docs, rows, nothing):
    from padrino.llm.substrings import remove_repeated_substrings

    seen, want = set(), {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone, new = np.zeros(len(data) + 1, bool), set()
        for i in range(len(data) - 49):
            if data[i : i + 50] in seen:
                gone[i : i + 50] = True
            new.add(data[i : i + 50])
        seen |= new
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        want[doc] = (len(data), int(gone.sum()), spans, sha(bytes(b for b, g in zip(data, gone) if not g)))
    got = remove_repeated_substrings(docs).drop("kept").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want
    assert remove_repeated_substrings(nothing).count() == 0


def test_suffix_arrays_match_sorting():
    from padrino.llm.suffix_array import suffix_arrays

    rng = np.random.default_rng(0)
    texts = [np.append(rng.integers(1, 4, n), 0) for n in range(40)] + [np.append(np.tile([2, 1, 2], 9), 0)]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    want = [b + i for t, b in zip(texts, offsets) for i in sorted(range(len(t)), key=lambda i: t[i:].tolist())]
    assert suffix_arrays(np.concatenate(texts), offsets).tolist() == want


def test_suffix_array_of_one_long_text():
    from time import process_time

    from padrino.llm.suffix_array import suffix_arrays

    line = np.random.default_rng(4).integers(2, 6, 120)
    text = np.append(np.tile(np.append(line, 1), 3000), 0)
    before = process_time()
    order = suffix_arrays(text, np.array([0, len(text)]))
    assert process_time() - before < 4
    place = np.empty(len(text), np.int64)
    place[order] = np.arange(len(text))
    a, b = order[1:-1], order[2:]
    assert order[0] == len(text) - 1 and np.array_equal(np.sort(order), np.arange(len(text)))
    assert np.all((text[a] < text[b]) | ((text[a] == text[b]) & (place[a + 1] < place[b + 1])))


def test_passages(docs, rows, nothing):
    from padrino.llm.passages import remove_repeated_passages

    seen, want = set(), {}
    for doc, text, *_ in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        want[doc] = (len(words), sum(gone), sha(b" ".join(w for w, g in zip(words, gone) if not g)))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(docs).collect()} == want
    assert remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("parts", [1, 3])
def test_passages_of_rows_given_twice(spark, rows, parts):
    from padrino.llm.passages import remove_repeated_passages

    # The last text repeats its own beginning.
    texts = [rows[8][1], rows[5][1], rows[9][1] + " " + rows[9][1]]
    once = [(i, t, "", "", "") for i, t in enumerate(texts)]
    want = [tuple(r) for r in remove_repeated_passages(spark.createDataFrame(once, SCHEMA)).collect()]
    twice = spark.createDataFrame(once + once, SCHEMA).repartition(parts)
    assert sorted(map(tuple, remove_repeated_passages(twice).collect())) == sorted(want + want)
    assert sorted(r[2] > 0 for r in want) == [False, False, True]


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_groups(docs, rows, nothing, size, percent):
    from padrino.llm.similar import one_of_each_group, similar_groups

    sets = {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    assert {tuple(r) for r in similar_groups(docs, size, percent).collect()} == {(d, len(s), group[d]) for d, s in sets.items()}
    if size == 5:
        kept = one_of_each_group(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == set(group.values())
        assert one_of_each_group(nothing).count() == 0


def test_common_phrases_do_not_join_unrelated_texts(spark):
    from padrino.llm.components import connected_components
    from padrino.llm.similar import prefix_edges

    rng = random.Random(8)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(80)) for _ in range(1000)]
    texts += [texts[0] + " h", "a " + texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    sizes = [r["count"] for r in connected_components(prefix_edges(docs, 5, 80, 16)).groupBy("root").count().collect()]
    assert 3 <= max(sizes) <= 20


def test_broadcast_values_take_little_disk_and_are_removed(spark, docs):
    import pickle

    from padrino.llm.arrays import mix
    from padrino.llm.frequent import frequent_values, may_hold
    from padrino.llm.similar import similar_groups
    from padrino.llm.toxicity import fit

    values = mix(np.arange(1000, dtype=np.uint64))
    (bitmap,) = frequent_values(docs, lambda block: values, 16, least=(1,))
    sent = pickle.dumps(bitmap)
    assert len(sent) < 1 << 20
    assert np.array_equal(pickle.loads(sent), bitmap) and may_hold(pickle.loads(sent), values).all()

    folder = spark.sparkContext._temp_dir
    before = set(os.listdir(folder))
    similar_groups(docs, 3, 90)
    fit(docs.selectExpr("text", "doc_id % 2 as label", "lang"))
    assert set(os.listdir(folder)) <= before


def test_near_copies_under_one_id(spark, rows):
    from padrino.llm.similar import one_of_each_group

    original, other = rows[5][1], rows[8][1]
    texts = [(1, original), (1, other), (1, original + " more"), (1, other), (2, original), (None, other), (3, "short"), (3, "brief")]
    kept = [r.text for r in one_of_each_group(spark.createDataFrame([(i, t, "", "", "") for i, t in texts], SCHEMA)).collect()]
    assert len(kept) == 4 and {"short", "brief", other} < set(kept)


def test_token_files(docs, rows, nothing):
    from tokenizers import Tokenizer

    from padrino.llm.token_files import token_id_files

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for doc, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_id_files(docs, path).collect())) == want
    assert token_id_files(nothing, path).count() == 0


def test_mixing(docs, rows, nothing):
    from padrino.llm.mixing import mix_documents, mix_plan, water_fill

    assert water_fill([10, 100, 100], [5, 2, 1], 210, 3) == [30, 120, 60]
    plan = mix_plan(docs).collect()
    assert len(plan) == len(rows) and all(r.taken <= 3 * r["size"] for r in plan)
    assert {r.doc_id: r["size"] for r in plan} == {d: len((t or "").encode().split()) for d, t, *_ in rows}
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    assert mix_plan(nothing).count() == 0


def test_decontamination(spark, docs, rows, nothing):
    from padrino.llm.decontamination import contaminated, decontaminate

    item = " ".join(rows[10][1].split()[25:60]).upper()
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, "none of these words is there at all")], "item_id long, text string")
    hits = {d for d, t, *_ in rows if item.lower().replace("É", "é") in " ".join((t or "").split())}
    assert hits and {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} >= {(d, 1) for d in hits} - {(d, 1) for d in hits if "é" in item.lower()}
    assert decontaminate(docs, items.where("item_id > 1")).count() == len(rows)
    assert contaminated(nothing, items).count() == 0
    odd = spark.createDataFrame([(None, item, "", "", ""), (None, "clean", "", "", ""), (1, item, "", "", ""), (1, "clean too", "", "", "")], SCHEMA)
    assert sorted(r.text for r in decontaminate(odd, items).collect()) == ["clean", "clean too"]


def test_nearest(spark):
    from padrino.llm.top_k import nearest

    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 6)).round(1)
    x[50:90] = x[3]  # ties
    data = [(i, v) for i, v in enumerate(x.tolist())]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (None, [1.0])]
    vectors = spark.createDataFrame(data + odd, "vec_id long, embedding array<float>")
    whole = np.floor(x.astype(np.float32).astype(np.float64) * 1024).astype(int)
    want = set()
    for q in range(0, 300, 50):
        score = whole @ whole[q]
        best = [i for i in sorted(range(300), key=lambda i: (-score[i], i)) if i != q][:10]
        want |= {(q, r, i, int(score[i])) for r, i in enumerate(best, 1)}
    assert {tuple(r) for r in nearest(vectors, vectors.where("vec_id % 50 = 0 and vec_id < 300")).collect()} == want


def test_chat_round_trip(spark):
    from padrino.llm.chat import format_conversations, read_turns

    # Made-up turns that quote the template's own marks.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nhi"), (1, 1, "assistant", "<\\|x <|y|> é"), (2, None, None, None), (2, 1, "a\nb", "<|nl|>")]
    out = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = {r[0]: [tuple(t) for t in r[1]] for r in out.select("conv_id", read_turns(out.formatted)).collect()}
    assert read == {1: [t[2:] for t in turns[:2]], 2: [("", ""), ("a\nb", "<|nl|>")]}


def test_licenses(spark, nothing):
    from padrino.llm.licenses import scan_licenses

    texts = ["Released under the MIT License. The mit-license", "Licensed under CC BY-NC 4.0.", None, "submit license", "GNU General\nPublic License"]
    found = scan_licenses(spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], SCHEMA)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.labels) for r in found] == [(8, 2, 3, "mit"), (7, 0, None, "cc-by-nc"), (0, 0, None, ""), (2, 0, None, ""), (4, 1, 1, "gpl")]
    assert scan_licenses(nothing).count() == 0


def test_licenses_of_notices_wrapped_over_lines(spark):
    from padrino.llm.licenses import scan_licenses

    bsd = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal"
    scattered = "Licensed " + "and so on " * 20 + "under CC BY, not NC"
    texts = [bsd, "word " * 40 + mit + " word" * 40, "released under\nthe\nMIT\nlicence", "Licensed under CC BY 4.0.\nSa maison", bsd.replace("without", "without " + "word " * 9), scattered]
    found = scan_licenses(spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], SCHEMA)).orderBy("doc_id").collect()
    assert [(r.labels, r.score) for r in found] == [("bsd", 1.0), ("mit", 1.0), ("", 0.0), ("", 0.0), ("", 0.0), ("cc-by-nc", 1.0)]


def test_encoding_takes_little_more_memory_than_its_texts():
    import tracemalloc

    from padrino.llm.arrays import blocks
    from padrino.llm.token_files import Encoder, encode

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    text = ("a" * 60 + " ") * 50_000
    (block,) = blocks(iter([pa.record_batch({"text": [text]})]))
    tracemalloc.start()
    ids, ends = encode(block, encoder)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert ends.tolist() == [len(ids)]
    assert peak < 12 * len(text)


def test_toxicity_on_held_out_rows(spark):
    from padrino.llm.toxicity import fit, score_documents

    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    made = [(i, " ".join([word() for _ in range(30)] + ["rudeword"] * (i % 4 == 0)), "en", float(i % 4 == 0)) for i in range(900)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, label double")
    net = fit(table.where("doc_id < 600"))
    scored = score_documents(table.where("doc_id >= 600"), net).collect()
    assert sum((r.score >= 0.5) == (r.label == 1) for r in scored) >= 0.95 * len(scored)
    empty = spark.createDataFrame([(1, None, None), (2, "", "en")], "doc_id long, text string, lang string")
    assert all(0 <= r.score <= 1 for r in score_documents(empty, net).collect())


def test_toxicity_learns_from_every_labelled_row(spark):
    from padrino.llm.toxicity import training_rows

    ids = spark.range(13_000).withColumnRenamed("id", "doc_id")
    docs = ids.selectExpr("doc_id", "repeat('word ', if(doc_id = 5, 20000, 1)) text", "'en' lang")
    labels = ids.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic")
    rows = training_rows(docs, labels, labels.doc_id != 7)
    assert sorted(r.doc_id for r in rows.select("doc_id").collect()) == [i for i in range(13_000) if i != 7]


def test_toxicity_learned_in_many_parts(spark, monkeypatch):
    from padrino.llm import toxicity

    monkeypatch.setattr(toxicity, "PART_BYTES", 20_000)
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    made = [(i, " ".join([word() for _ in range(30)] + ["rudeword"] * (i % 4 == 0)), "en", float(i % 4 == 0)) for i in range(2000)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, label double")
    net = toxicity.fit(table.where("doc_id < 1500"))
    scored = toxicity.score_documents(table.where("doc_id >= 1500"), net).collect()
    assert sum(r.toxic == (r.label == 1) for r in scored) >= 0.95 * len(scored)
    assert set(net.thresholds) == {None, "en"}


def test_toxicity_parts_hold_every_labelled_text_and_move_no_other(spark, monkeypatch):
    from padrino.llm import toxicity

    monkeypatch.setattr(toxicity, "PART_BYTES", 2_000)
    moved = spark.sparkContext.accumulator(0)
    coded = toxicity.coded

    def counted(batches):
        for batch in coded(batches):
            moved.add(len(batch))
            yield batch

    monkeypatch.setattr(toxicity, "coded", counted)
    ids = spark.range(3_000).withColumnRenamed("id", "doc_id")
    docs = ids.selectExpr("doc_id", "if(doc_id = 30, null, concat('word', doc_id)) text", "if(doc_id = 60, null, 'en') lang")
    docs = docs.union(docs.where("doc_id = 90"))
    labels = ids.where("doc_id % 10 = 0").selectExpr("doc_id", "cast(doc_id % 20 = 0 as int) toxic")
    labels = labels.union(spark.createDataFrame([(10, 1), (20, None), (None, 1)], "doc_id long, toxic int"))
    parts = toxicity.labelled_parts(docs, labels, labels.doc_id != 50).collect()
    assert len(parts) > 1
    assert moved.value < 310
    found = sorted((y, x) for part in parts for y, x in zip(part.label, _cut(part.words, part.size)))
    rows = toxicity.training_rows(docs, labels, labels.doc_id != 50).select("text", "label").collect()
    ids_of = lambda text: next(toxicity.word_ids(pa.record_batch({"text": [text or ""]})))[0].astype(np.uint16).tobytes()
    assert found == sorted((float(r.label), ids_of(r.text)) for r in rows)


def _cut(words, sizes):
    ends = 4 * np.cumsum(sizes)
    return [bytes(words[end - 4 * size : end]) for end, size in zip(ends, sizes)]


def test_toxicity_of_a_very_long_text_before_a_short_one():
    from padrino.llm.toxicity import BUCKETS, WORDS_AT_ONCE, train

    rng = np.random.default_rng(2)
    texts = [rng.integers(0, BUCKETS, (n, 2)).astype(np.int32) for n in (2 * WORDS_AT_ONCE + 9, 5)]
    net = train([t[:50] for t in texts], np.array([0.0, 1.0]), epochs=1)
    alone = [net.score(t, np.array([0, len(t)]))[0] for t in texts]
    assert net.score(np.concatenate(texts), np.cumsum([0, *map(len, texts)])).tolist() == pytest.approx(alone)


def test_toxicity_does_not_depend_on_where_a_text_is_cut(monkeypatch):
    from padrino.llm import toxicity

    rng = np.random.default_rng(3)
    texts = [rng.integers(0, toxicity.BUCKETS, (n, 2)).astype(np.int32) for n in (0, 1, 6, 7, 8, 9, 14, 60, 3)]
    net = toxicity.train([t for t in texts], np.array([0.0, 1.0] * 4 + [1.0]), epochs=3)
    joined, offsets = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    whole = net.score(joined, offsets).tolist()
    monkeypatch.setattr(toxicity, "WORDS_AT_ONCE", 7)
    assert net.score(joined, offsets).tolist() == pytest.approx(whole, abs=1e-6)
