"""Different words that a polynomial hash modulo 2**64 can't tell apart, made up for the test."""

import numpy as np

SCHEMA = "doc_id long, text string"


def thue_morse(a: str, b: str) -> str:
    return "".join(b if i.bit_count() % 2 else a for i in range(1024))


def pairs(n: int) -> tuple[str, str]:
    """Two texts of ``n`` words without a common word."""
    letters = [(chr(97 + i), chr(98 + i)) for i in range(20)]
    return tuple(" ".join(thue_morse(*(x if side else x[::-1])) for x in (letters * 2)[:n]) for side in (0, 1))


def test_passages_and_groups(spark):
    from padrino.llm.passages import remove_repeated_passages
    from padrino.llm.similar import similar_groups
    from padrino.llm.substrings import remove_repeated_substrings

    docs = spark.createDataFrame(list(enumerate(pairs(20))), SCHEMA)
    assert [r.n_removed for r in remove_repeated_passages(docs).collect()] == [0, 0]
    assert {r.component_id for r in similar_groups(docs, 3, 90).collect()} == {0, 1}
    texts = [r.text.encode() for r in docs.orderBy("doc_id").collect()]
    seen = {texts[0][i : i + 50] for i in range(len(texts[0]) - 49)}
    gone = np.zeros(len(texts[1]), bool)
    for i in range(len(texts[1]) - 49):
        if texts[1][i : i + 50] in seen:
            gone[i : i + 50] = True
    assert {r.doc_id: r.n_removed for r in remove_repeated_substrings(docs).collect()} == {0: 0, 1: int(gone.sum())}


def test_equal_hashes_are_compared_in_full():
    from padrino.llm.arrays import Block, span_numbers
    from padrino.llm.passages import Units, _window_numbers
    from padrino.llm.arrays import words

    data = np.frombuffer(b"ab cd ab ce abc", np.uint8)
    own = words(Block(None, data, np.array([0, len(data)])))
    same = np.zeros(5, np.uint64)  # as if all words had one hash
    number = span_numbers(data, own.starts, own.ends, same)
    assert number[0] == number[2] and len(set(number.tolist())) == 4

    text = [f"w{i % 25}" for i in range(60)] + ["other"] + [f"w{i % 25}" for i in range(30)]
    data = np.frombuffer(" ".join(text).encode(), np.uint8)
    own = words(Block(None, data, np.array([0, len(data)])))
    at = np.arange(len(text) - 19)
    got = _window_numbers(Units(np.zeros(len(text), np.uint64), own.offsets, own.starts, own.ends), data, at)
    want = [tuple(text[i : i + 20]) for i in at]
    assert len(set(zip(got.tolist(), want))) == len(set(want)) == len(set(got.tolist()))
