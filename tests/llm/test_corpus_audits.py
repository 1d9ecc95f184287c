"""Word pieces, source divergence and manifests against plain recomputation. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from climgap.llm import merkle, source_divergence, word_pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, tree long, n long, term string"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def documents(n, seed=5):
    """Texts over a small vocabulary in four languages of unequal size, with nulls, repeated rows and clashing columns."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(["en"] * 5 + ["de", "de", None, ""])
        terms = [rng.choice(["Über", "the", "THE", "straße", f"t{chr(97 + rng.randrange(9))}", "x1y", "漢字"]) for _ in range(rng.randrange(30))]
        text = rng.choice([" ".join(terms)] * 9 + [None, "", "\n"])
        rows.append((i, text, lang, rng.choice(["a", "a", "a", "b", "é", None]), None if i % 7 == 0 else i, "clash", 1, 2, "clash"))
    return rows + rows[3:5] + [(None, "no key", "en", "a", 1, "clash", 1, 2, "clash"), (n, "alone", "it", "b", 5, "clash", 1, 2, "clash")]


@pytest.fixture(scope="module")
def rows():
    return documents(300)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def plain_divergence(rows, least, top):
    groups, files, seen = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        seen.add((lang, source))
        groups[lang, source].update(terms)
        files[lang].update(set(terms))
    out = set()
    for lang in {g[0] for g in seen}:
        kept = [t for t, n in files[lang].items() if n >= least]
        own = {s: groups[lang, s] for l, s in seen if l == lang}
        total = sum(own.values(), Counter())

        def share(counts):
            n = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (n + 5 * len(kept)) for t in kept}

        shares, q = {s: share(c) for s, c in own.items()}, share(total)
        for s, p in shares.items():
            pairs = [(-sum(abs(p[t] - o[t]) for t in kept), i.encode()) for i, o in shares.items() if i != s]
            terms = [(q[t] - p[t], t.encode()) for t in kept if own[s][t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, i.decode(), -v, k + 1) for k, (v, i) in enumerate(items)}
    return out


@pytest.mark.parametrize("least, top", [(30, 50), (1, 3), (1, 50), (10_000, 50)])
def test_divergence_equals_recomputation(docs, rows, least, top):
    got = source_divergence.divergence(docs, least, top).collect()
    want = plain_divergence(rows, least, top)
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_many_equal_values_are_cut_in_byte_order(spark):
    terms = ["ω" + chr(97 + i // 26) + chr(97 + i % 26) for i in range(200)] + ["zz"]
    rows = [(i, " ".join(terms if i % 2 else ["common"] * 50), "en", f"s{i % 2}") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert set(map(tuple, source_divergence.divergence(docs, 2, 50).collect())) == plain_divergence(rows, 2, 50)


def plain_manifest(rows):
    """For each row: leaf, subroot, root and the hash of its siblings, run by run."""
    def up(nodes):
        """The root, and for each node the siblings on its way up."""
        siblings, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
        while len(nodes) > 1:
            runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
            for run in runs:
                for i in run:
                    for o in owners[i]:
                        siblings[o] += [nodes[k] for k in run if k != i]
            owners = [[o for i in run for o in owners[i]] for run in runs]
            nodes = [sha(*[nodes[i] for i in run]) for run in runs]
        return nodes[0], siblings

    def leaf(r):
        values = (r[0], r[3], r[2], r[4], r[1])
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append((-1 if r[0] is None else r[0], leaf(r)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [up([h for _, h in sorted(groups[g])]) for g in order]
    root, above = up([t[0] for t in trees])
    return sorted((key, h, top, root, sha(*own, *more)) for g, (top, steps), more in zip(order, trees, above)
                  for (key, h), own in zip(sorted(groups[g]), steps))


@pytest.mark.parametrize("n", [1, 9, 300])
def test_manifest_equals_recomputation(spark, n):
    rows = documents(n) if n > 5 else [(1, "one", "en", "a", 3, "clash", 1, 2, "clash")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = merkle.manifest(docs, also=["n_chars", "hash"])
    got = found.select("doc_id", "leaf", "subroot", "root", merkle.proof_hash("proof")).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got) == plain_manifest(rows)
    assert found.where(merkle.fold("leaf", "proof") != found.root).count() == 0
    assert found.where(merkle.fold(merkle.hash_of("leaf"), "proof") == found.root).count() == 0


def test_binary_manifest_and_empty_table(spark, docs, rows):
    found = merkle.manifest(docs, width=2)
    assert found.count() == len(rows) and found.select("root").distinct().count() == 1
    assert found.where(merkle.fold("leaf", "proof") != found.root).count() == 0
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    with open(MODEL, "rb") as f:
        return word_pieces.MergeVocabulary(f.read())


def test_pieces_equal_the_library(vocabulary):
    rng = random.Random(3)
    parts = [" ", "  ", "▁", "a", "the", "ing", "é", "漢", "\0", "\n", " ", "�", "😀", "12", "²", "<0x41>", "<s>", "<unk>", "́", "A", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(5_000)] + ["", "a" * 50_000, " " * 3_000 + "x"]
    ids = vocabulary.library.encode(texts)
    assert list(map(vocabulary.encode, texts)) == ids
    assert list(map(vocabulary.decode, ids)) == vocabulary.library.decode(ids)
    vocabulary.check()
    assert not vocabulary.new and not vocabulary.differing
    vocabulary.new["▁wrong"] = (5, 6)
    vocabulary.check()
    assert not vocabulary.agrees("a wrong") and vocabulary.agrees("a right")
    vocabulary.differing.clear()
    broken = [[rng.randrange(3, 400) for _ in range(rng.randrange(9))] for _ in range(2_000)]
    assert list(map(vocabulary.decode, broken)) == vocabulary.library.decode(broken)


def test_pieces_of_a_table(spark, docs, rows, vocabulary):
    got = word_pieces.with_pieces(docs, MODEL).collect()
    assert len(got) == len(rows) and all(r.as_library for r in got)
    want = Counter((r[0], tuple(vocabulary.library.encode(r[1] or "")), r[1] or "") for r in rows)
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in got) == want
    assert word_pieces.with_pieces(spark.createDataFrame([], SCHEMA), MODEL).count() == 0
