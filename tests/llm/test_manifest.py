import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from clicktrail.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The top of a list of hashes, and each one's siblings on the way up as lists of left and right."""
    groups, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                for leaf in groups[at]:
                    proofs[leaf].append(("".join(nodes[run.start : at]), "".join(nodes[at + 1 : run.stop])))
        groups = [[leaf for at in run for leaf in groups[at]] for run in runs]
        nodes = [digest(*(nodes[at] for at in run)) for run in runs]
    return nodes[0], proofs


def leaf(row):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def expected(rows):
    languages = defaultdict(list)
    for doc_id, source, lang, n_chars, text in rows:
        languages[b"" if lang is None else b"=" + lang.encode()].append((doc_id, leaf((doc_id, source, lang, n_chars, text))))
    tops = {k: tree([h for _, h in sorted(own)]) for k, own in languages.items()}
    order = sorted(tops)
    root, upper = tree([tops[k][0] for k in order])
    return sorted(
        (doc_id, h, tops[k][0], root, proof + above)
        for k, above in zip(order, upper, strict=True)
        for (doc_id, h), proof in zip(sorted(languages[k]), tops[k][1], strict=True)
    )


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def test_same_tree_as_built_by_hand(spark):
    """Languages of 1, 8, 9, 65 and 130 documents, one of them missing; some fields missing, one row repeated."""
    sizes = {"en": 130, None: 9, "é": 65, "de": 8, "zz": 1, "": 2}
    rows = [(7 * i + 1000 * k, None if i % 5 == 0 else f"s{i}", lang, None if i % 4 == 0 else i, None if i % 7 == 0 else f"Tèxt {i}" * (i % 3))
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows.append(rows[3])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in manifest.manifest(docs).collect())
    assert found == expected(rows)


def test_changed_copies_are_found(spark):
    rows = [(i, "s", "en" if i % 3 else "de", 1, "Same" if i % 2 else "same") for i in range(100)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("received", F.lower("text"))
    found = manifest.check_copies(docs, "received").collect()
    wanted = {doc_id: digest(*(a + b for a, b in proof)) for doc_id, *_, proof in expected(rows)}
    assert {r.doc_id: r.proof_sha256 for r in found} == wanted
    assert all(r.verified == (r.doc_id % 2 == 0) == (r.folded_root == r.root) for r in found)


def test_few_rows(spark):
    docs = spark.createDataFrame([(None, None, None, None, None)], SCHEMA)
    (row,) = manifest.manifest(docs).collect()
    assert row.leaf == row.subroot == row.root == digest("-----") and row.proof == []
    assert manifest.manifest(docs.limit(0)).count() == 0
