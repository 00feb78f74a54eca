"""Each operator against its definition, on small tables with odd rows.

All texts, urls, vectors and chat turns here are made up for the tests."""

import hashlib
import os
import random
import struct

import numpy as np
import pytest

from reelframe.llm import bpe, exact_dedup, licenses, packing, queries, toxicity, transcripts, url_filter, vector_search

VOCABULARY = os.environ.get("TOKENIZER_DIR", "")
ODD_TEXTS = [None, "", "Hello  world\n\n it's 12 <|endoftext|>", "é ßü 日本　x\x1cy", " ".join(f"word{i}" for i in range(9000)), "a" * 70_000]


def table(spark, rows, schema="doc_id long, text string, token_ids int, row int"):
    width = schema.count(",") + 1
    return spark.createDataFrame([(*r, *[0] * (width - len(r))) for r in rows], schema).repartition(3)


def test_exact_duplicates(spark):
    rows = [(1, "Ab"), (2, "aB"), (2, "ab"), (3, "É"), (4, "é"), (5, None), (6, ""), (None, "ab"), (None, "q"), *[(i, "same") for i in range(10, 60)]]
    docs = table(spark, rows)
    got = exact_dedup.exact_duplicates(docs, fan_in=2).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.text_sha256, []).append(r)
    assert sorted(len(g) for g in groups.values()) == [1, 1, 1, 2, 4, 50]
    for digest, group in groups.items():
        assert {r.group_size for r in group} == {len(group)} and sum(r.kept for r in group) == 1
        assert {r.keep_id for r in group} == {max((r.doc_id for r in group if r.doc_id is not None), default=None)}
    assert hashlib.sha256(b"ab").hexdigest() in groups
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 6
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_merged_runs_against_plain_groups(spark):
    rnd = random.Random(8)
    rows = [(i, rnd.choice([f"t{rnd.randrange(90)}", "HOT", "hot"])) for i in range(700)]
    groups = {}
    for i, text in rows:
        groups.setdefault(hashlib.sha256(text.lower().encode()).hexdigest(), []).append(i)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(11)
    for fan_in in (2, 3, 20):
        got = exact_dedup.exact_duplicates(docs, fan_in=fan_in).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got) == sorted(
            (i, max(ids), len(ids), i == max(ids), digest) for digest, ids in groups.items() for i in ids
        )
    assert exact_dedup.exchange_sizes(11, 2) == [2, 2, 2, 2] and exact_dedup.exchange_sizes(11, 8) == [8, 2] and exact_dedup.exchange_sizes(1, 8) == []


def test_no_text_is_lost_when_a_later_read_is_split_differently(spark, tmp_path):
    rows = [(i, f"text {i % 400}") for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(12).write.parquet(f"{tmp_path}/docs")
    kept = exact_dedup.drop_exact_duplicates(spark.read.parquet(f"{tmp_path}/docs"))
    spark.conf.set("spark.sql.files.minPartitionNum", "12")  # as with more cores
    try:
        assert sorted(r.doc_id for r in kept.collect()) == list(range(200, 600))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_encode_and_decode(spark):
    ranks = os.path.join(VOCABULARY, "byte_bpe_50k.tiktoken")
    rows = list(enumerate(ODD_TEXTS)) + [(None, "x"), (1, "")]
    got = bpe.decode_documents(bpe.encode_documents(table(spark, rows), ranks), ranks).collect()
    assert len(got) == len(rows)
    plain = bpe.load_encoding(ranks)
    texts = {i: t or "" for i, t in rows}
    for r in got:
        assert bytes(r.decoded).decode() == texts[r.doc_id]
        assert list(struct.unpack(f"<{len(r.token_ids) // 4}I", r.token_ids)) == plain.encode_ordinary(texts[r.doc_id])


def test_json_vocabulary_gives_the_ids_of_tokenizers():
    from tokenizers import Tokenizer

    path = os.path.join(VOCABULARY, "byte_bpe_50k.json")
    tokenizer, encoding = Tokenizer.from_file(path), bpe.load_json_encoding(path)
    for text in ODD_TEXTS[1:]:
        assert bpe.encode_text(encoding, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(8))
def test_packing_uses_every_token_once(seed):
    rnd = random.Random(seed)
    lengths = [rnd.choice([1, rnd.randint(1, 9000), rnd.randint(1, 700), 1500]) for _ in range(rnd.choice([0, 1, 5, 800]))]
    pieces = packing.pack(lengths, 2048)
    documents, sequences = {}, {}
    for doc, start, length, sequence, offset in pieces:
        documents.setdefault(doc, []).append((start, length))
        sequences.setdefault(sequence, []).append((offset, length))
    for whole, parts in ((dict(enumerate(lengths)), documents), (None, sequences)):
        for key, spans in parts.items():
            at = 0
            for start, length in sorted(spans):
                assert start == at and length > 0
                at += length
            assert at == whole[key] if whole else at <= 2048 and at & (at - 1) == 0
    assert len(documents) == len(lengths) and sum(sum(n for _, n in s) < 2048 for s in sequences.values()) <= 11


def test_packed_ids_make_up_the_texts(spark):
    path = os.path.join(VOCABULARY, "byte_bpe_50k.json")
    got = packing.pack_documents(table(spark, list(enumerate(ODD_TEXTS))), path).orderBy("doc_id", "start").collect()
    encoding = bpe.load_json_encoding(path)
    for i, text in enumerate(ODD_TEXTS):
        ids = b"".join(bytes(r.token_ids) for r in got if r.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == [*bpe.encode_text(encoding, text or "").tolist(), 1]
    assert packing.pack_documents(table(spark, [(1, "x")]).limit(0), path).count() == 0


def test_least_squares_finds_a_known_solution():
    a = np.array([[1.0, 0, 2], [0, 1, 1], [1, 1, 0]])
    assert np.allclose(packing.non_negative_least_squares(a, a @ [3.0, 0, 2]), [3, 0, 2])


def test_toxicity_learns_and_separates(spark):
    rnd = random.Random(1)
    clean = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    rows, labels = [], []
    for i in range(400):
        words = rnd.choices(clean, k=60)
        if i % 4 == 0:
            words[7] = rnd.choice(["grubbler", "grubb1ing"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = table(spark, [*rows, (900, None), (901, "You ST0PID, ѕcum!"), (902, "an empty trash can")])
    known = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, known.where("doc_id < 300 OR doc_id IS NULL"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model, docs["doc_id"]).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, toxic in labels if i >= 300)
    assert scores[900] == scores[902] < 0.5 and all(0 <= s <= 1 for s in scores.values())
    total = toxicity.match_features(model.automaton(), "You STUPID, ѕcum!")[0]
    assert total > toxicity.match_features(model.automaton(), "stupid")[0] > 0
    assert toxicity.fit_toxicity(docs, known.limit(0)) == toxicity.ToxicityModel()


def test_license_places_against_every_block():
    rnd = random.Random(4)
    vocabulary = "released under the mit license cc by all rights reserved general public x y".split()
    prepared = licenses.prepare(licenses.PHRASES, {"Released under the MIT License": "mit"}, {b"mit": 1, b"the": 50}, 0.8)
    index = {}
    for template in prepared:
        for word in template.prefix:
            index.setdefault(word, []).append(template)
    wanted = set("released under the mit license".split())
    for _ in range(300):
        words = rnd.choices(vocabulary, k=rnd.randrange(0, 30))
        found = licenses.find_licenses([w.encode() for w in words], index)
        phrases = sorted((label, at) for text, label in licenses.PHRASES.items() for at in range(len(words)) if words[at:at + len(text.split())] == text.split())
        assert sorted((m[0], m[3]) for m in found if m[1]) == phrases
        # Every block of six words with four of the template's meets a match.
        blocks = [at for at in range(len(words)) if len(wanted & set(words[at:at + 6])) >= 4]
        matches = [m for m in found if not m[1]]
        assert all(any(m[3] < at + 6 and at < m[3] + m[4] for m in matches) for at in blocks) and bool(blocks) == bool(matches)
        assert all(len(wanted & set(words[m[3]:m[3] + m[4]])) == round(m[5] * 5) >= 4 and m[4] <= 6 for m in matches)
    assert licenses.words_of("CC-BY É_ü 4.0") == ["cc".encode(), b"by", "É".encode(), "ü".encode(), b"4", b"0"]


def test_license_scan_of_odd_rows(spark):
    docs = table(spark, [(1, None), (2, "All\nrights, RESERVED."), (2, ""), (None, "Released under the MIT License")])
    got = sorted((r.doc_id or 0, r.n_words, [m.label for m in r.matches]) for r in licenses.scan_licenses(docs).collect())
    assert got == [(0, 5, ["mit"]), (1, 0, []), (2, 0, []), (2, 3, ["reserved"])]


def test_license_notices_get_no_label_of_a_similar_one(spark):
    notices = {text: {label} for text, label in licenses.TEMPLATES.items()} | {
        "Licensed under CC BY 4.0": set(), "Released under the Apache License": set(), "Released under the BSD License": set(),
        "Licensed under the Mozilla Public License, Version 2.0": set(), "Licensed under the Apache License 2.0": {"apache-2.0"},
        "This work is licensed under the GNU General Public License, version 2": set(),
        "This program is licensed under the GNU General Public License, version 3": {"gpl-3.0"},
        "Released under MIT License": {"mit"}, "Distributed under the MIT Software License, Version 1.0": {"mit"},
        "Licensed under CC BY-SA 3.0": {"cc-by-sa"},
    }
    docs = table(spark, list(enumerate(notices)))
    got = {r.doc_id: {m.label for m in r.matches if m.named and not m.phrase} for r in licenses.scan_licenses(docs).collect()}
    assert {text: got[i] for i, text in enumerate(notices)} == notices


def test_vector_search_matches_all_products(spark):
    rnd = np.random.default_rng(2)
    vectors = rnd.integers(-60, 60, (500, 16))
    vectors[100:300] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (None, [1] * 16), (902, [3, 4])]
    stored = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    got = vector_search.top_inner_products(stored, stored.where("vec_id % 50 = 0"), 5).collect()
    want = []
    for q in range(0, 500, 50):
        scores = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(500) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(tuple(r) for r in got) == want


def test_url_rules_and_propagation(spark):
    link = '<a href="https://{}/x">'.format
    rows = [
        (1, "http://A.Example.NET/en/1?q#f", ""), (2, "https://x.net/", link("bad.com")), (3, "http://site.com#y", link("x.net")),
        (4, "http://good.com/", ""), (5, "http://z.org/fr/a", link("good.com")), (6, None, None), (7, "no url", "x"), (8, "http://example.network/en/", None),
    ]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), queries.URL_RULES).collect()}
    assert got == {
        1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("x.net", "/", "net/", "block"), 3: ("site.com", "", None, "block"),
        4: ("good.com", "/", None, "allow"), 5: ("z.org", "/fr/a", "org/fr/", "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("example.network", "/en/", None, "allow"),
    }


def test_few_blocked_pages_do_not_block_their_domain(spark):
    link = '<a href="https://{}/x">'.format
    rules = [url_filter.Rule("block", "shop.com", "/de/"), url_filter.Rule("block", "bad.net", "/"), url_filter.Rule("block", "alone.org", "/de/")]
    urls = [f"http://{host}.shop.com/{path}/{i}" for host in "abc" for i in range(10) for path in (["de"] if i == 0 else ["en"])]
    urls += [f"http://alone.org/{path}/" for path in ("de", "en", "fr")] + [f"http://full.shop.com/de/{i}" for i in range(9)] + ["http://full.shop.com/en/"]
    rows = [(url, "") for url in urls] + [("http://bad.net/", "")] + [(f"http://spam.info/{i}", link("bad.net")) for i in range(5)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    got = {(r.host, r.verdict) for r in url_filter.judge_pages(pages, rules).where("rule IS NULL").collect()}
    assert got == {(f"{host}.shop.com", "allow") for host in "abc"} | {("alone.org", "allow"), ("full.shop.com", "block"), ("spam.info", "block")}


def test_transcripts_recover_unmarked_turns(spark):
    rnd = random.Random(3)

    def conversation(i):
        turns, lines, roles, starts = [], [], [], []
        for turn in range(rnd.randrange(2, 7)):
            role = ("user", "assistant")[turn % 2]
            said = " ".join(["why"] * rnd.randrange(2, 5)) + "?" if role == "user" else "because " * rnd.randrange(20, 40) + "so."
            turns.append((role, said))
            lines.append(("" if rnd.random() < 0.1 else f"{role.title()}: ") + said)
            roles.append(role)
            starts.append(True)
        return (i, "\n".join(lines), roles, starts), turns

    made = [conversation(i) for i in range(200)]
    labelled = spark.createDataFrame([m[0] for m in made[:150]], "conv_id long, text string, roles array<string>, starts array<boolean>")
    model = transcripts.fit_speakers(labelled)
    right = sum(transcripts.parse_transcript(row[1], model) == turns for row, turns in made[150:])
    assert right >= 48
    odd = spark.createDataFrame([(1, None), (2, " \n"), (None, "User: hi"), (3, "x")], "conv_id long, text string")
    got = {(r.conv_id, r.turn): r.rendered for r in transcripts.parse_transcripts(odd, model).collect()}
    assert set(got) == {(None, 0), (3, 0)} and got[None, 0] == "<|im_start|>user\nhi<|im_end|>\n"
