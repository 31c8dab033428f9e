"""Token alignment against whole texts encoded and compared byte by byte, on made-up odd texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

SCHEMA = "doc_id long, text string, pairs string"


def texts():
    rng = random.Random(4)
    marks = ["a", "the", "Hello", "'s", "é", "ñandú", "ﬁ", "日本語", "😀", "👩‍👩‍👧", "<s>", "</s>", "<|endoftext|>", "<0x0A>", "x=1;", "ÄÖ", "\x00", "ё", "0001"]
    gaps = [" ", "  ", "\n", "\n\n  ", "\t", "", " ", "　", "\r\n", " \n "]
    made = ["".join(rng.choice(marks) + rng.choice(gaps) for _ in range(rng.randint(1, 60))) for _ in range(120)]
    return [None, "", " ", "  ", "\n", " a", "a ", "a  b", "one ▁ two", "fine again", "fine again", "é" * 500, "ab" * 3000, "é  ▁", *made]


def encoders():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


@pytest.mark.parametrize("parts", [1, 5])
def test_alignment(spark, monkeypatch, parts):
    from padrino.llm import alignment

    monkeypatch.setattr(alignment, "CHUNK_BYTES", 4096)
    a, b = encoders()
    letters = alignment._byte_letters()
    groups, rows = {}, list(enumerate(texts()))
    for i, text in rows:
        if not text:
            continue
        want = (" " + text).encode()
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        names = [a.id_to_token(x) for x in ids[0]], [b.id_to_piece(x) for x in ids[1]]
        data = [bytes(letters[c] for c in x) for x in names[0]], [bytes.fromhex(x[3:5]) if b.is_byte(k) else x.replace("▁", " ").encode() for x, k in zip(names[1], ids[1])]
        if b"".join(data[0]) != want or b"".join(data[1]) != want:
            continue
        ends = [list(accumulate(map(len, d))) for d in data]
        low, groups[i] = 0, []
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups[i].append([[x for x, e in zip(ids[s], ends[s]) if low < e <= cut] for s in (0, 1)])
            low = cut
    links = {i: Counter((x, y) for left, right in g for x in left for y in right) for i, g in groups.items()}
    count, best = Counter(p for own in links.values() for p in own), defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    want = set()
    for i, _ in rows:
        g, own = groups.get(i, []), links.get(i, Counter())
        told = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in g)
        want.add((
            i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(own.values()), sum(n for p, n in own.items() if count[p] == best[p[0]]),
            sum(n * count[p] for p, n in own.items()), hashlib.sha256(told.encode()).hexdigest() if g else "",
        ))
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in rows], SCHEMA).repartition(parts)
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = {tuple(r) for r in alignment.align_tokenizers(docs, *paths).collect()}
    assert got == want and len(groups) > 100
    assert alignment.align_tokenizers(docs.limit(0), *paths).count() == 0
