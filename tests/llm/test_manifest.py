"""The manifest against a plain recursive one, on made-up rows with odd ones among them."""

import hashlib

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, node string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def folded(nodes: list[str]) -> tuple[str, list[str]]:
    """Root and, for each node, all its siblings up to the root."""
    proofs, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for j in run:
                for leaf in under[j]:
                    proofs[leaf] += "".join(nodes[k] for k in run if k != j)
        under = [[leaf for j in run for leaf in under[j]] for run in runs]
        nodes = [sha("".join(nodes[j] for j in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1, "é": 8, "": 2}, {"a": 600, "b": 513, "B": 512, None: 65}, {f"l{i}": 1 for i in range(10)}])
def test_manifest(spark, sizes):
    from padrino.llm.manifest import dataset_manifest

    rows = []
    for lang, n in sizes.items():
        for _ in range(n):
            i = len(rows) * 7 % 10007
            rows.append((i, [None, "", "Text é " * (i % 5)][i % 3], lang, None if i % 4 else "s", None if i % 6 else i, "kept out"))
    want, tops, proofs = {}, [], {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(r for r in rows if r[2] == lang)
        field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
        leaves = [sha("".join(map(field, (r[0], r[3], r[2], r[4], r[1])))) for r in own]
        top, proof = folded(leaves)
        proofs[len(tops)] = [(r[0], leaf, top, p) for r, leaf, p in zip(own, leaves, proof)]
        tops.append(top)
    root, above = folded(tops)
    want = {(i, leaf, top, root, sha(p + above[t])) for t, found in proofs.items() for i, leaf, top, p in found}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    # The received copy is altered in some rows on purpose.
    found = dataset_manifest(docs.selectExpr("*", "if(doc_id % 2 = 0, lower(text), text) as came"), received={"text": "came"}).collect()
    assert {tuple(r)[:4] + (r.proof_sha256,) for r in found} == want and len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        same = r.doc_id % 2 == 1 or (texts[r.doc_id] or "").lower() == (texts[r.doc_id] or "")
        assert r.verified == same and (r.folded_root == r.root) == same


def test_repeated_rows_and_no_rows(spark):
    from padrino.llm.manifest import dataset_manifest

    rows = [(1, "a", "en", "s", 1, ""), (1, "a", "en", "s", 1, ""), (None, None, None, None, None, None), (None, "x", None, None, None, None)]
    found = dataset_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 4 and all(r.verified for r in found)
    assert dataset_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
