"""Search recall, digests and word budgets of corpus operators against plain Python (rows made up for the tests)."""

import hashlib
import random
import re


def shingles(text: str) -> set:
    words = re.findall("[a-z0-9]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_short_items_inside_long_texts_are_found(spark):
    from padrino.llm.decontamination import contaminated

    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(2000)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [words(rng.choice([5, 9, 30, 120])) for _ in range(60)]
    docs = []
    for d in range(40):
        text = words(rng.choice([0, 300, 3000]))
        for item in rng.sample(items, 6):
            copy = list(item)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = copy
        docs.append((d, " ".join(text).capitalize()))
    sets = [shingles(" ".join(item).upper()) for item in items]
    want = {(d, i) for d, text in docs for own in [shingles(text)] for i, s in enumerate(sets) if len(s & own) >= 0.8 * len(s)}
    benchmark = spark.createDataFrame([(i, " ".join(item).upper()) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), benchmark).collect()}
    assert found <= want and len(want) > 60
    assert len(found) >= 0.98 * len(want)


def test_conversation_digests(spark):
    from padrino.llm.chat import conversation_digests, format_conversations

    turns = [
        (1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"), (1, 2, "assistant", "é𝄞 <\\|"),
        (2, 0, "system", None), (2, 1, "user", "no answer\n"), (3, 5, "assistant", ""), (3, 1, "assistant", "first"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    formatted = format_conversations(table)
    length = {r.conv_id: len(r.formatted) for r in formatted.collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = set()
    for conv in (1, 2, 3):
        own = [(role, text or "") for c, _, role, text in sorted(turns, key=lambda t: t[:2]) if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        want.add((conv, len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)), len(learned), sha(learned), length[conv]))
    assert {tuple(r) for r in conversation_digests(formatted).collect()} == want
    assert conversation_digests(format_conversations(table.limit(0))).count() == 0


def test_a_mix_meets_its_targets_and_repeats_itself(spark):
    from padrino.llm.mixing import mix_plan

    rng = random.Random(4)
    sources = ["a"] * 300 + ["b"] * 100 + ["c"] * 30 + [None] * 50
    docs = spark.createDataFrame([(i, "w " * rng.randint(0, 60), s) for i, s in enumerate(sources)], "doc_id long, text string, source string")
    plan = mix_plan(docs.repartition(3)).collect()
    assert sorted(map(tuple, plan)) == sorted(map(tuple, mix_plan(docs.repartition(5)).collect()))
    groups = {(r.source_size, r.target) for r in plan}
    assert len(groups) == 4 and sum(t for _, t in groups) <= sum(s for s, _ in groups) + 1e-6
    for size, target in groups:
        taken = sum(r.taken for r in plan if r.source_size == size)
        assert target <= 3 * size + 1e-6 and abs(taken - target) <= 60
