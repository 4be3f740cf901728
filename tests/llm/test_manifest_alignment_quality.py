"""Merkle proofs, token alignment and text quality against plain one-by-one versions; all texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adledger.llm import alignment, manifest, quality

DOCS = "doc_id long, source string, lang string, n_chars long, text string, digest string, pos long, score double"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with nulls, repeats, very long texts, and columns named like those the operators add."""
    pick = random.Random(4)
    words = ["Der", "kate", "lume", "Sor", "12", "x's", "é", "日本", "a\tb", "\n", "  ", "<|endoftext|>", "...!"]
    rows = []
    for i in range(700):
        text = " ".join(pick.choices(words, k=pick.randrange(12)))
        rows.append((i * 3 % 701, f"s{i % 3}" if i % 7 else None, pick.choice(["aa", "aa", "aa", "b", None]), len(text), text, "k", 1, 0.5))
    rows += [(701, None, None, None, None, None, None, None), (702, "s", "only", 0, "", "k", 1, 0.0), (703, "s", "aa", 3, "▁ab", "k", 1, 0.0),
             (704, "s", "b", 9, "Same text", "k", 1, 0.0), (704, "s", "b", 9, "Same text", "k", 1, 0.0), (None, "s", "b", 9, "Same text", "k", 1, 0.0),
             (705, "s", "b", 9, " ".join(pick.choices(words, k=60_000)), "k", 1, 0.0)]
    rows += [(1000 + i, "s", "b", 9, "Copied often", "k", 1, 0.0) for i in range(300)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    # The numbers of signs decide the made-up labels.
    labels = [(r[0], int("!" not in (r[4] or "")), 0) for r in rows if r[0] is not None and r[0] < 700]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def plain_tree(nodes):
    """Levels of a tree, from the leaves to the root."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i : i + 8])) for i in range(0, len(found[-1]), 8)])
    return found


def siblings(tree, at):
    out = ""
    for level in tree[:-1]:
        start = at // 8 * 8
        out += "".join(d for i, d in enumerate(level[start : start + 8], start) if i != at)
        at //= 8
    return out


@pytest.mark.parametrize("block_levels", [1, 4])
def test_proofs_match_a_tree_built_in_one_place(spark, folder, block_levels):
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()

    def leaf(r, text):
        values = [r["doc_id"], r["source"], r["lang"], r["n_chars"], text]
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    trees = {}
    for r in docs:
        trees.setdefault(r["lang"], []).append((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {lang: plain_tree([x[2] for x in sorted(trees[lang])]) for lang in order}
    top = plain_tree([built[lang][-1][0] for lang in order])
    want = Counter()
    for i, lang in enumerate(order):
        for at, (_, _, own) in enumerate(sorted(trees[lang])):
            want[own, built[lang][-1][0], top[-1][0], sha(siblings(built[lang], at) + siblings(top, i))] += 1
    rows = manifest.prove_leaves(manifest.document_leaves(spark.read.parquet(f"{folder}/documents.parquet")), block_levels).collect()
    assert Counter((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in rows) == want
    import zlib

    texts = {r["doc_id"]: r["text"] for r in docs}
    for r in rows:
        text, doc_id = texts[r["doc_id"]], r["doc_id"]
        altered = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 0 and text is not None and any("A" <= c <= "Z" for c in text)
        assert r["verified"] == (r["folded_root"] == r["root"]) == (not altered)


@pytest.mark.parametrize("rows", [0, 1])
def test_proofs_of_hardly_any_leaves(spark, rows):
    leaves = spark.createDataFrame([("", 1, "ab", "ab")][:rows], "tree string, doc_id long, leaf string, given string")
    assert [(r["root"], r["proof_sha256"], r["verified"]) for r in manifest.prove_leaves(leaves).collect()] == [("ab", sha(""), True)][:rows]


@pytest.fixture(scope="module")
def tokenizers():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


def plain_alignment(aligner, tokenizer, text):
    """Token ids, groups and links of a text whose tokens spell it out, compared pair by pair."""
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    spelled_a, spelled_b = [aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]
    if not text or not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
        return [], [], "", Counter()
    ends_a, ends_b = np.cumsum([len(x) for x in spelled_a]).tolist(), np.cumsum([len(x) for x in spelled_b]).tolist()
    groups, links, i, j = [], Counter(), 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
        for m in range(i, x):
            for n in range(j, y):
                if ends_a[m] - len(spelled_a[m]) < ends_b[n] and ends_b[n] - len(spelled_b[n]) < ends_a[m]:
                    links[a[m], b[n]] += 1
        groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
        i, j = x, y
    return a, b, ";".join(groups), links


@pytest.fixture(scope="module")
def byte_level(tokenizers):
    tokenizer = Tokenizer.from_str(tokenizers[0])
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_alignment_matches_whole_texts_compared_pair_by_pair(spark, folder, tokenizers, byte_level):
    aligner = alignment.Aligner(*tokenizers)
    docs = [r for r in spark.read.parquet(f"{folder}/documents.parquet").collect() if len(r["text"] or "") < 5_000]
    plain = {r["text"]: plain_alignment(aligner, byte_level, r["text"] or "") for r in docs}
    counts = Counter(pair for r in docs for pair in plain[r["text"]][3])
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    want = Counter()
    for r in docs:
        a, b, groups, links = plain[r["text"]]
        want[r["doc_id"], len(a), len(b), groups.count("|") if groups else 0, sum(links.values()),
             sum(n for pair, n in links.items() if counts[pair] == most[pair[0]]), sum(n * counts[pair] for pair, n in links.items()),
             sha(groups) if groups else ""] += 1
    short = spark.read.parquet(f"{folder}/documents.parquet").where("text is null or length(text) < 5000")
    measures, pairs = alignment.align_tokenizers(short, *tokenizers, block_links=500)
    assert Counter(tuple(r) for r in measures.collect()) == want
    assert {(r["a"], r["b"]): r["docs"] for r in pairs.collect()} == counts


def test_segments_give_the_tokens_of_whole_texts(tokenizers, byte_level):
    aligner, pick = alignment.Aligner(*tokenizers), random.Random(6)
    parts = [" ", "  ", "\n", "\r\n", "\t", " \t", "\x1c", "　", "\xa0", "the", " foo", "Étre", "'s", "123", "!!", ";\r", "<s>", "<0x0A>", "日本", "😀", "\x85"]
    for _ in range(3_000):
        text = "".join(pick.choices(parts, k=pick.randrange(1, 9)))
        groups = plain_alignment(aligner, byte_level, text)[2]
        assert ";".join(x.groups for x in aligner.segments([text])[0]) == groups


def test_alignment_of_an_empty_table(spark, tokenizers):
    measures, pairs = alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *tokenizers)
    assert measures.count() == pairs.count() == 0


def test_quality_of_held_out_documents(spark, folder):
    rows = quality.document_quality(spark, folder).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    judged = [r["predicted"] == ("!" not in texts[r["doc_id"]]) for r in rows if r["held_out"] and (r["doc_id"] or 0) < 700 and len(texts[r["doc_id"]] or "") > 20]
    assert len(judged) > 100 and np.mean(judged) > 0.9


def test_normal_equations_match_a_direct_fit(spark):
    pick = np.random.default_rng(1)
    rows = [(pick.normal(size=quality.STATISTICS).tolist(), int(pick.random() < 0.5)) for _ in range(300)]
    model = quality.fit_quality(spark.createDataFrame(rows, "statistics array<double>, quality int").repartition(5), F.lit(False), waves=20)
    z, y = model.waves(np.array([r[0] for r in rows])), np.array([r[1] for r in rows])
    direct = np.linalg.solve(z.T @ z + quality.RIDGE * len(z) * np.eye(21), z.T @ y)
    assert np.allclose(model.weights, direct)


def test_random_waves_approximate_the_gaussian_kernel(spark):
    pick = np.random.default_rng(2)
    rows = [(pick.normal(size=quality.STATISTICS).tolist(), i % 2) for i in range(40)]
    model = quality.fit_quality(spark.createDataFrame(rows, "statistics array<double>, quality int"), F.lit(False), waves=4_000)
    x = (np.array([r[0] for r in rows]) - model.means) / model.scales
    z = model.waves(np.array([r[0] for r in rows]))[:, :-1]
    kernel = np.exp(-((x[:, None] - x[None]) ** 2).sum(axis=2) / (2 * quality.STATISTICS))
    assert np.abs(z @ z.T - kernel).max() < 0.1


def test_isotonic_levels_rise_and_keep_the_sum():
    pick = np.random.default_rng(3)
    n = pick.integers(1, 9, 50).astype(float)
    good = pick.binomial(n.astype(int), np.linspace(0.1, 0.9, 50)).astype(float)
    level = quality.isotonic(good, n)
    assert (np.diff(level) >= -1e-12).all() and np.isclose((level * n).sum(), good.sum())


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (4, 1), (6, 1)]])
def test_quality_with_hardly_any_labels(spark, tmp_path, labels):
    docs = [(i, "some text" if i else None) for i in range(9)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    scores = [r["score"] for r in quality.document_quality(spark, str(tmp_path)).collect()]
    assert len(scores) == 9 and all(0 <= s <= 1 for s in scores)
