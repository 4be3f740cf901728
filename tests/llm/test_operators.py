"""Corpus operators against brute force, round trips and odd rows; all texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from adledger.llm import components, fingerprints, hosts, language, licenses, mixing, packing, simhash, topk, toxicity
from adledger.llm.components import connected_components
from adledger.llm.storage import stored, temporary_tables

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, id long"
WORDS = [a + b + c for a in ("ba", "ko", "ri", "tu") for b in ("lan", "mer", "sok", "dil") for c in ("a", "en", "ig", "os")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 400)
    rows = [(i, prose(i, 60) + "\n" + prose(i + 100, 40)) for i in range(20)]
    rows += [(20, long), (21, long), (22, long.replace("balana", "balane", 1)), (23, None), (24, ""), (25, " \n\t"), (25, " \n\t"), (None, "x"), (26, prose(7, 9000))]
    return spark.createDataFrame([(i, t, "aa" if (i or 0) % 2 else None, f"s{(i or 0) % 3}" if i != 3 else None, 0, "k", 1) for i, t in rows], DOCS)


def test_components_match_a_sequential_search(spark):
    pick = random.Random(3)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1100)]
    parent = {x: x for link in links for x in link}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: root(x) for link in links if link[0] != link[1] for x in link}


def test_golay_keys_meet_for_every_pair_within_four_bits():
    pick = random.Random(5)
    for _ in range(2000):
        a = pick.getrandbits(64)
        b = a
        for bit in pick.sample(range(64), pick.randrange(5)):
            b ^= 1 << bit
        keys, rows = simhash.golay_keys(np.array([a, b], dtype=np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_simhash_components_match_all_pairs(docs):
    rows = simhash.simhash_components(docs).collect()
    assert len(rows) == docs.count()
    texts = {(r["doc_id"], simhash.fingerprint(r["text"])) for r in docs.collect()}
    group = {f: f for _, f in texts}
    for _ in group:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    ids = {}
    for i, f in texts:
        if i is not None:
            ids[group[f]] = min(i, ids.get(group[f], i))
    assert {(r["doc_id"], int(r["fingerprint"], 16), r["component_id"]) for r in rows} == {(i, f, ids.get(group[f])) for i, f in texts}


def test_top_matches_equal_brute_force_with_ties(spark):
    pick = random.Random(9)
    vectors = [(i, [pick.randrange(-40, 40) for _ in range(4)]) for i in range(300)] + [(i, [39, 39, 39, 39]) for i in range(300, 400)]
    table = spark.createDataFrame([*vectors, (500, None), (None, [1, 2, 3, 4])], "vec_id long, v array<long>")
    found = {}
    for r in topk.top_matches(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(found) == list(range(0, 400, 50))
    for q, got in found.items():
        scores = sorted((-sum(x * y for x, y in zip(vectors[q][1], v)), i) for i, v in vectors if i != q)[:10]
        assert [got[k] for k in range(1, 11)] == [(i, -s) for s, i in scores]


def test_top_matches_with_scores_just_above_a_tied_group(spark):
    scores = [1_000_000, -1_000_000] + [700_000] * 60 + [700_000 + x for x in (50, 80, 110, 140, 170)]
    vectors = spark.createDataFrame([(i, [x, 0]) for i, x in enumerate(scores)], "vec_id long, v array<long>")
    queries = spark.createDataFrame([(1000 + i, [1, i]) for i in range(40)], vectors.schema)
    best = sorted((-x, i) for i, x in enumerate(scores))[:10]
    found = {}
    for r in topk.top_matches(vectors, queries).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    assert found == {1000 + i: best for i in range(40)}


def test_packed_pieces_hold_every_id_once(docs):
    vocabulary = packing.read_vocabulary()
    rows = packing.pack_documents(docs, vocabulary).collect()
    at = 0
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert (r["sequence_id"], r["offset"]) == divmod(at, 4096) and len(r["ids"]) == r["length"]
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes())
        at += r["length"]
    from tokenizers import Tokenizer

    own = Tokenizer.from_str(vocabulary)
    long = sorted((r for r in rows if r["doc_id"] == 26), key=lambda r: r["start"])
    assert sum((r["ids"] for r in long), []) == [*own.encode(prose(7, 9000), add_special_tokens=False).ids, 2]


def test_mix_meets_targets_and_copy_bound(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(total)
    for source, (target, size) in targets.items():
        own = [r for r in rows if r["source"] == source]
        assert target <= 3 * size and abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own)
    assert mixing.apply_mix(docs).columns == docs.columns


def test_longer_documents_are_drawn_more_often_and_as_often_as_expected(spark):
    sizes = [3] * 100 + [40] * 100 + [600] * 100
    # The second source is small and wants more words than the first leaves it.
    docs = spark.createDataFrame([(i, " ".join(["w"] * n), "a") for i, n in enumerate(sizes)] + [(1000, "w " * 9000, "b")], "doc_id long, text string, source string")
    seeds, drawn = 12, {n: 0 for n in sizes}
    for seed in range(seeds):
        for r in mixing.mix_sources(docs, seed=seed).where("source = 'a'").collect():
            drawn[r["size"]] += r["copies"]
    aims = mixing.expected_copies(spark.createDataFrame([("a", n.bit_length(), 100 * n, r["target"]) for r in mixing.mix_sources(docs).where("doc_id = 0").collect() for n in drawn],
                                                        "source string, class int, words long, target double"))
    expected = {r["class"]: r["expected"] for r in aims.collect()}
    assert expected[2] < expected[6] < expected[10]
    for size, copies in drawn.items():
        assert copies / seeds / 100 == pytest.approx(expected[size.bit_length()], abs=0.06)


def test_temporary_tables_are_deleted_and_kept_ones_stay(spark):
    with temporary_tables():
        gone, kept = stored(spark.range(5)), stored(spark.range(7), keep=True)
        folders = [frame.inputFiles()[0].removeprefix("file://").rpartition("/")[0] for frame in (gone, kept)]
        assert all(map(os.path.isdir, folders))
    assert [os.path.isdir(folder) for folder in folders] == [False, True] and kept.count() == 7


def test_fingerprints_follow_the_next_document(docs):
    rows = fingerprints.fingerprint_documents(docs.where("doc_id < 25"), parts=4).orderBy("doc_id").collect()
    texts = [r["text"] or "" for r in docs.where("doc_id < 25").orderBy("doc_id").collect()]
    import hashlib

    expected = [hashlib.sha256(fingerprints.edited(t, texts[(i + 1) % 25]).encode()).hexdigest() for i, t in enumerate(texts)]
    assert [r["edited_sha256"] for r in rows] == expected
    assert rows[20]["near_next"] == 1.0 and rows[20]["fingerprint"] == rows[21]["fingerprint"] and rows[0]["near_next"] < 0.3
    assert fingerprints.to_hex(fingerprints.text_print("a b\nc")) == fingerprints.to_hex(fingerprints.text_print("c\na b"))


def test_fingerprints_follow_inserted_and_deleted_paragraphs(spark):
    texts = {1: prose(1, 20) + "\n" + prose(2, 9), 2: "a b c\n\nd", 3: "", 4: prose(3, 50)}
    prints = spark.createDataFrame([(i, fingerprints.to_hex(fingerprints.text_print(t))) for i, t in texts.items()], "doc_id long, fingerprint string")
    changes = [(1, prose(2, 9), -1), (1, "new one", 2), (2, None, -1), (2, "d", 1), (2, "d", -1), (3, "", 3000), (9, "x", 1), (None, "x", 1)]
    after = {1: f"new one\n{prose(1, 20)}\nnew one", 2: "d\na b c", 3: "\n" * 3000, 4: texts[4]}
    found = fingerprints.update_fingerprints(prints, spark.createDataFrame(changes, "doc_id long, paragraph string, count int")).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {i: fingerprints.to_hex(fingerprints.text_print(t)) for i, t in after.items()} and len(found) == 4


def test_language_of_held_out_texts(spark):
    other = str.maketrans("aeiou", "éèüöä")
    rows = [(i, prose(i, 30).translate(other) if i % 2 else prose(i, 30), "yy" if i % 2 else "xx") for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(table.where("doc_id < 80"))
    found = language.predict_language(table.where("doc_id >= 80").union(spark.createDataFrame([(200, None, "und"), (201, "12 !", "und")], table.schema)), model)
    assert found.where("lang <> lang_pred").isEmpty()


def test_toxicity_sees_through_disguise(spark):
    rows = [(prose(i, 40) + (" you idiot" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    learn = spark.createDataFrame(rows, "text string, toxic int")
    tests = spark.createDataFrame([("balana 1d10t rimera", 1), ("balana i d i o t", 1), ("balana idiiiot", 1), ("balana rimera", 0), ("", 0), (None, 0)], learn.schema)
    found = toxicity.toxicity(learn.union(tests).withColumn("new", F.lit(1)), learn).where("text is null or length(text) < 30").collect()
    assert [(r["text"], r["toxic"]) for r in found if (r["toxicity"] >= 0.5) != bool(r["toxic"])] == []


def test_toxicity_sees_signs_at_the_end_and_broken_words(spark):
    # Made-up insults in disguise, beside clean words with meaningless signs.
    rows = [(prose(i, 40) + (" idiot worthless" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    learn = spark.createDataFrame(rows, "text string, toxic int")
    bad = ["worthle$$", "idio7", '"1d10t"', "[1d10t]", "x/1d10t", "i  d  i  o  t", "id iot", "id-iot", "wor th less"]
    good = ["balana$$$", "[rimera]", "rim era", "kolana-tudil", "b  a  l", "2019 $$"]
    tests = spark.createDataFrame([(f"balana {x}", 1) for x in bad] + [(f"balana {x}", 0) for x in good], learn.schema)
    found = toxicity.toxicity(learn.union(tests), learn).where("length(text) < 30").collect()
    assert len(found) == 15 and [(r["text"], r["toxicity"]) for r in found if (r["toxicity"] >= 0.5) != bool(r["toxic"])] == []


def test_license_spans(spark):
    text = prose(1, 50) + "\nThis work is licensed under the GNU General Public Licence, version 3.\n" + prose(2, 50)
    rows = licenses.scan_licenses(spark.createDataFrame([(1, text), (2, prose(3, 90)), (3, None), (4, "")], "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["license"]) for r in rows] == [(1, "GPL-3.0")]
    assert rows[0]["matched"] == text[rows[0]["start"] : rows[0]["end"]] and 0.8 <= rows[0]["coverage"] < 1


def test_each_notice_is_found_as_its_own_licence_and_version(spark):
    listed = [(name, notice) for name, texts in licenses.NOTICES.items() for notice in texts]
    other = ["Licensed under the Apache License, Version 1.1.", "This work is licensed under the GNU General Public License, version 1."]
    rows = [(i, f"{prose(i, 30)}\n{notice}\n{prose(i + 500, 30)}") for i, notice in enumerate([n for _, n in listed] + other)]
    rows += [(0, rows[0][1]), (900, prose(5, 200_000) + " " + listed[0][1])]
    found = licenses.scan_licenses(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")).collect()
    expected = [(i, name, 1.0) for i, (name, _) in enumerate(listed)] + [(0, listed[0][0], 1.0), (900, listed[0][0], 1.0)]
    assert sorted((r["doc_id"], r["license"], r["coverage"]) for r in found) == sorted(expected)


def test_trusted_links_do_not_outweigh_a_link_to_a_blocked_host(spark):
    link = lambda host: f'<a href="http://{host}/x">'
    rows = [(i, f"http://w{i}.example.net/en/", link("farm.com") + link("good.com")) for i in range(12)]
    rows += [(100, "http://farm.com/", link("bad.net")), (101, "http://bad.net/", None), (102, "http://good.com/", ""), (102, "http://good.com/", "")]
    judged = hosts.judge_pages(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")).collect()
    assert len(judged) == len(rows) and all(0 <= r["trust"] <= 1 and 0 <= r["distrust"] <= 1 for r in judged)
    assert {r["page_id"] for r in judged if r["verdict"] == "block"} == {100, 101}


def test_distrust_flows_to_hosts_that_link_to_blocked_ones(spark):
    link = '<a href="http://bad.net/x">'
    rows = [(1, "http://bad.net/x", ""), (2, "HTTP://Farm.com/a?b", link), (3, "http://fine.com", "<a href='/x'>"), (4, None, None), (5, "no url", ""), (6, "http://w.example.net/en/1", None)]
    found = {r["page_id"]: r for r in hosts.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: r["verdict"] for i, r in found.items()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow"}
    assert (found[2]["host"], found[2]["path"], found[4]["host"], found[6]["rule"]) == ("farm.com", "/a", "", "example.net/en/")


@pytest.mark.parametrize("among", [False, True])
def test_distrust_does_not_thin_out_among_many_linking_hosts(spark, among):
    to = lambda *names: "".join(f'<a href="http://{name}/x">' for name in names)
    farm = [f"farm{i}.com" for i in range(30)]
    rows = [(i, f"http://{host}/", to("bad.net", *(farm if among else []))) for i, host in enumerate(farm)]
    rows += [(100, "http://bad.net/x", ""), (101, "http://news.com/", to("bad.net", "a.com", "b.com", "c.com")), (102, "http://a.com/", to("news.com"))]
    found = {r["page_id"]: r["verdict"] for r in hosts.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: "block" for i in range(30)}, 100: "block", 101: "allow", 102: "allow"}


def test_words_encoded_once_give_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    vocabulary, pick = packing.read_vocabulary(), random.Random(8)
    encoder, tokenizer = packing.WordEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    parts = ["Word", "word", "ÉTÉ", "e", "́", " ", "  ", "\n", "\r\n", "\t", "\x1c", "　", ",", ".", "!?", "*", "'s", "don't", "12", "²", "İ", "ΑΣ", "日本", "😀", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(10))) for _ in range(20_000)]
    whole = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.by_word and encoder.any_case
    for text, ids, found in zip(texts, whole, encoder.ids(texts)):
        assert found.tolist() == ids, text


def test_byte_level_tokenizers_are_given_whole_texts():
    vocabulary = packing.read_vocabulary(name="byte_bpe_50k.json")
    encoder = packing.WordEncoder(vocabulary)
    assert not encoder.by_word and [x.tolist() for x in encoder.ids(["a b", ""])] == [list(x) for x in encoder.encode(["a b", ""])]


def test_many_new_words_are_encoded_in_groups(monkeypatch):
    encoder = packing.WordEncoder(packing.read_vocabulary())
    words = [f"w{i}" for i in range(3 * packing.WORDS_AT_ONCE)]
    expected = [i for ids in encoder.encode(words) for i in ids]
    encode, given = encoder.encode, []
    monkeypatch.setattr(encoder, "encode", lambda texts: given.append(len(texts)) or encode(texts))
    assert encoder.ids([" ".join(words)])[0].tolist() == expected
    assert max(given) <= packing.WORDS_AT_ONCE


def test_shared_keys_are_found_in_parts(spark, monkeypatch):
    written = []

    def counted(frame):
        written.append(stored(frame))
        return written[-1]

    monkeypatch.setattr(components, "stored", counted)
    members = [(i % 700 - 350, i) for i in range(2_000)] + [(1_000 + i, i) for i in range(500)]
    found = components.shared_keys(spark.createDataFrame(members, "key long, id long")).collect()
    assert sorted(map(tuple, found)) == sorted((key, (key + 350) % 700, i) for key, i in members if key < 1_000)
    assert max(table.count() for table in written) < len(members) / 2


def test_rows_are_shuffled_once_to_find_shared_keys(spark, monkeypatch):
    plans = []

    def planned(frame):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return frame

    monkeypatch.setattr(components, "stored", planned)
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        components.shared_keys(spark.range(100).selectExpr("id % 70 AS key", "id"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(plans) == components.KEY_PARTS
    for plan in plans:
        assert plan.count("- Exchange hashpartitioning") == 1 and plan.count("ReusedExchange") == 1


def test_tokenized_texts_are_read_a_few_at_a_time(spark):
    """A worker turns only so many characters into strings at once, and no text is lost between the groups."""
    texts = [prose(i, 3_000) for i in range(60)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    vocabulary = packing.read_vocabulary()
    encoder = packing.WordEncoder(vocabulary)
    tokens = packing.tokenized(docs, vocabulary)
    assert "MapInArrow" in tokens._jdf.queryExecution().executedPlan().toString()
    rows = tokens.orderBy("at").collect()
    expected = [[*ids.tolist(), packing.END_ID] for ids in encoder.ids([text or "" for text in texts])]
    assert [r["ids"] for r in rows] == expected and [r["doc_id"] for r in rows] == list(range(62))
    assert [r["at"] for r in rows] == [sum(map(len, expected[:i])) for i in range(62)]
