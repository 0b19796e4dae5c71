"""Corpus operators against plain versions on small tables that the tests build, odd rows included."""

from __future__ import annotations

import json
import os
import re
import sys

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugeflow.llm import embeddings, language, line_runs, mixing, packing, pii, simhash, topk, toxicity
from gaugeflow.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fp string, row long"
LONG = " ".join(f"w{i}" for i in range(3000))
PASSAGE = "this made up passage of ten words repeats across documents here"


def words(rng, n: int) -> str:
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the tests: copies, near copies, nulls, empty and long texts, repeated ids and rows."""
    rng = np.random.default_rng(3)
    texts = [words(rng, 60) for _ in range(12)]
    found = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)]
    found += [(20, texts[0], "en", "s0"), (21, texts[0] + " tail", "en", None), (22, f"{texts[1]}\n{PASSAGE}", None, "s1")]
    found += [(23, f"{PASSAGE}\n\n{texts[2][:100]}", "en", "s2"), (24, None, "en", "s1"), (25, "", None, "s1"), (26, " \n\t ", "en", "s1")]
    found += [(27, LONG, "en", "s2"), (27, LONG, "en", "s2"), (None, texts[3], "en", "s0"), (None, None, None, None), (28, "One", "en", "s0")]
    return [(*r, None, "clash", 7) for r in found]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def groups_by_brute_force(near: np.ndarray, ids: list) -> list:
    roots = list(range(len(ids)))
    while True:
        new = [min(roots[j] for j in np.flatnonzero(near[i])) for i in range(len(ids))]
        if new == roots:
            return [min((ids[j] for j in range(len(ids)) if roots[j] == r and ids[j] is not None), default=None) for r in roots]
        roots = new


def plain_fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(found[i : i + 4]) for i in range(len(found) - 3)] or [" ".join(found)] * bool(found)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs, rows):
    got = sorted(((r["doc_id"], r["fp"] & (2**64 - 1), r["component_id"]) for r in simhash.simhash_groups(docs).collect()), key=str)
    prints = [plain_fingerprint(r[1]) for r in rows]
    near = np.array([[(a ^ b).bit_count() <= 4 for b in prints] for a in prints])
    assert got == sorted(zip([r[0] for r in rows], prints, groups_by_brute_force(near, [r[0] for r in rows])), key=str)


def test_one_row_of_each_near_duplicate_group_stays(docs, empty):
    kept = simhash.keep_one(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and 0 in ids and 20 not in ids and ids.count(27) == 1
    assert len({24, 25, 26} & set(ids)) == 1 and simhash.keep_one(empty).count() == 0


def test_links_survive_in_large_keys(spark):
    """Fingerprints that differ in their last bits only share keys beyond the block size; all reach the smallest."""
    rng = np.random.default_rng(5)
    spread = [sum(1 << int(b) for b in np.flatnonzero(bits)) for bits in rng.integers(0, 2, (6000, 16))]
    values = sorted({v | 1 << 62 for v in spread}) + [-(1 << 63), -1]
    roots = components(simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long")))
    assert {r["node"] for r in roots.collect()} == set(values[:-2])


def test_line_runs_match_brute_force(spark):
    """Documents of short lines from a small made-up stock, so that runs of many lengths repeat."""
    rng = np.random.default_rng(9)
    stock = [["", "a b", "c", "d e f", "g h i j", "k"][i] for i in range(6)]
    texts = ["\n".join(stock[i] for i in rng.integers(0, 6, 14)) for _ in range(25)]
    got = line_runs.repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    found = {(r["doc_id"], p) for r in got for p in range(r["start"], r["end"]) if texts[r["doc_id"]][p] != "\n"}
    lines = [[(s.strip(), m) for s, m in zip(t.split("\n"), np.cumsum([0] + [len(x) + 1 for x in t.split("\n")])) if s] for t in texts]
    seen, expected = set(), set()
    for d, own in enumerate(lines):
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                run = tuple(s for s, _ in own[i:j])
                if sum(len(s.split()) for s in run) >= 8:
                    if run in seen:
                        expected |= {(d, p) for s, at in own[i:j] for p in range(at, at + len(s))}
                    seen.add(run)
    assert found == expected


def test_line_runs_are_cut_from_texts(docs, empty):
    cut = {r["doc_id"]: r["text"] for r in line_runs.without_repeated_runs(docs).collect()}
    assert 20 not in cut and PASSAGE not in cut[23] and cut[27] == LONG and cut[24] is None
    assert line_runs.without_repeated_runs(empty).count() == 0


def test_languages_are_told_apart(spark, docs, empty):
    """Two made-up languages that share no letters."""
    rng = np.random.default_rng(1)
    make = lambda letters: " ".join("".join(rng.choice(list(letters), 4)) for _ in range(30))
    data = [(i, make("abcdef" if i % 2 else "uvwxyz"), "a" if i % 2 else "u") for i in range(120)]
    table = spark.createDataFrame(data, "doc_id long, text string, lang string")
    model = language.train_language_model(table.where("doc_id < 80"))
    got = language.identify_languages(table.where("doc_id >= 80"), model).collect()
    assert all(r["lang_pred"] == r["lang"] and r["trusted"] and 0.5 < r["score"] <= 1 for r in got)
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, model).collect()}
    assert odd[24] == odd[25] == odd[26] == "und"
    assert language.train_language_model(empty) is None and language.with_known_language(empty).count() == 0


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 1, (300, 6)) * rng.choice([0.1, 1, 5], (300, 1))
    vectors[7] = vectors[8] = vectors[9]
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, []), (950, [1.0, 2.0])]
    got = topk.top_inner_products(spark.createDataFrame(data, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    whole = np.floor(256 * vectors).astype(np.int64)
    scores, expected = whole @ whole.T, set()
    for q in range(0, 300, 50):
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[q, i], i))[:5]
        expected |= {(q, k + 1, i, int(scores[q, i])) for k, i in enumerate(order)}
    assert {tuple(r) for r in got.collect()} == expected


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(0, 1, (60, 32))
    vectors = np.concatenate([base, base[:30] + rng.normal(0, 0.05, (30, 32)), base[0] + rng.normal(0, 0.1, (700, 32))])
    labels = [int(i % 2) for i in range(60)] + [int(i % 2) for i in range(30)] + [0] * 700
    data = [(i, v.tolist(), y) for i, (v, y) in enumerate(zip(vectors, labels))]
    data += [(900, None, 0), (901, [0.0] * 32, 0), (902, vectors[0].tolist(), None), (903, [float("inf")] * 32, 0)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    found = embeddings.vector_groups(table)
    got = {r["vec_id"]: r for r in found.collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)[None, :])
    links = near.sum(axis=1) - 1
    assert sum(got[i]["n_links"] for i in range(len(links))) >= 0.95 * links.sum()
    assert all(got[i]["n_links"] <= links[i] for i in range(len(links)))
    assert [got[i]["component_id"] for i in range(len(links))] == groups_by_brute_force(near, list(range(len(links))))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902, 903))
    assert embeddings.audit_recall(table, found) >= 0.9


@pytest.mark.parametrize("worth", [0, 1000])
def test_links_across_cells_are_counted(spark, monkeypatch, worth):
    """One group of near copies and many lone pairs, compared whole or dealt to small cells: no link is missed."""
    monkeypatch.setattr(embeddings, "CELL", 100)
    monkeypatch.setattr(embeddings, "WORTH", worth)
    rng = np.random.default_rng(8)
    lone = rng.normal(0, 1, (1000, 64))
    vectors = np.concatenate([lone, lone + rng.normal(0, 0.2, lone.shape), lone[0] + rng.normal(0, 0.2, (2000, 64))])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = [r["n_links"] for r in embeddings.vector_groups(table).orderBy("vec_id").collect()]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = ((unit @ unit.T >= 0.93).sum(axis=1) - 1).tolist()
    assert got == expected


def test_identical_vectors_all_link(spark):
    rng = np.random.default_rng(10)
    one = rng.normal(0, 1, 16)
    data = [(i, one.tolist(), "a") for i in range(1000)] + [(1000, (one + 0.01).tolist(), "a"), (1001, one.tolist(), "b")]
    found = embeddings.vector_groups(spark.createDataFrame(data, "vec_id long, embedding array<double>, label string"))
    got = [tuple(r) for r in found.orderBy("vec_id").collect()]
    assert got == [(i, 1000, 0, i == 0) for i in range(1001)] + [(1001, 0, 1001, True)]


def test_no_task_compares_a_whole_group(spark, monkeypatch):
    """Near copies that no pivots can part are compared in blocks."""
    monkeypatch.setattr(embeddings, "CELL", 100)
    vectors = 1 + np.random.default_rng(12).normal(0, 0.01, (1500, 16))
    data = [(i, v.tolist(), "0", True, 1) for i, v in enumerate(vectors)]
    rows = spark.createDataFrame(data, "vec_id long, embedding array<double>, cell string, home boolean, copies long")
    blocks = embeddings._blocks(rows).groupBy("block").agg(F.count_if("held").alias("held"), F.count_if("asks").alias("asks")).collect()
    assert len(blocks) == 64 and max(max(b["held"], b["asks"]) for b in blocks) < 300
    assert sum(b["held"] * b["asks"] for b in blocks) == 1500**2
    table = rows.select("vec_id", "embedding", F.lit(0).alias("label"))
    assert {tuple(r)[1:3] for r in embeddings.vector_groups(table).collect()} == {(1499, 0)}


def test_personal_data_rules_and_contexts(spark):
    """All addresses and numbers are made up."""
    texts = [f"mail jo.{i}@mail.example.com or call +1 (017) 555-77{i} from 10.0.0.{i} account 45394883434362{i}x" for i in range(10, 30)]
    texts += ["reach 1.2.3.4.5.6.7.8 or 300.1.1.1 a@b.c_x@d.e 4539 1488 0343 6467 or 12345678901234", None, "from 99887766A"]
    got = {r["doc_id"]: r for r in pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[20]["spans"].startswith("ip:6:13,ip:14:21,email:35:40,email:40:46,card:47:66")
    assert [got[0][c] for c in ("n_email", "n_ip", "n_card", "n_phone")] == [1, 1, 0, 1]
    assert got[21]["spans"] == "" and got[22]["spans"] == "id:5:14"


def test_toxic_expressions_are_learned(spark, empty):
    """Made-up insults among random words."""
    rng = np.random.default_rng(6)
    data = []
    for i in range(300):
        own = words(rng, 80).split()
        if i % 5 == 0:
            for at in rng.integers(0, 80, 5):
                own[at] = str(rng.choice(["grobblehead", "snarkface"]))
        data.append((i, " ".join(own), int(i % 5 == 0)))
    table = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(table, table.where("doc_id < 200"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None)], table.schema)
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(table.unionByName(odd), model).collect()}
    assert all(got[i] == int(i % 5 == 0) for i in range(200, 300)) and got[900] == got[901] == 0
    none = toxicity.train_toxicity_model(table, table.limit(0))
    assert toxicity.score_toxicity(table, none).agg(F.max("predicted")).first()[0] == 0


def test_packing_is_an_exact_cut(docs, rows, empty):
    pieces = packing.pack(docs, window=512).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    lengths = sorted(len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows)
    assert pieces["length"].sum() == sum(lengths)
    long = pieces[pieces["doc_id"] == 28]
    assert b"".join(long["ids"]) == np.array(tokenizer.encode("One", add_special_tokens=False).ids + [2], "<u4").tobytes()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        total = own["length"].sum()
        assert list(own["offset"]) == list(own["length"].cumsum() - own["length"]) and total <= 512
        assert total & (total - 1) == 0
    assert packing.pack(empty).count() == 0


def test_word_encoder_equals_the_tokenizer():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Don't stop... NOW, é É ÎLE Σας ΣΑΣ x<|endoftext|>y", "<|ENDOFTEXT|> a\x1cb 12½ ß ﬁ é 日本", "", "a,b. c!?"]
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts])):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_word_encoder_knows_every_token_and_other_files(tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    spec["normalizer"] = {"type": "Lowercase"}
    (tmp_path / "other.json").write_text(json.dumps(spec), encoding="utf-8")
    known, other = packing.WordEncoder(path), packing.WordEncoder(str(tmp_path / "other.json"))
    assert known.fast and not other.fast
    tokens = [known.tokenizer.decode([i]) for i in range(49406)]
    # Made up: a letter that Unicode 16 brought, a decomposed accent, a no-break space and broken UTF-8.
    texts = [" ".join(tokens), "".join(tokens[:5000]), "a\ua7cbb E\u0301t\u00c9 x\u00a0y <|endoftext|>\ua7cb", "", " \n "]
    for encoder in (known, other):
        for text, ids in zip(texts, encoder.encode([t.encode() for t in texts])):
            assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert known.encode([b"a\xff b"])[0].tolist() == known.tokenizer.encode("a\ufffd b", add_special_tokens=False).ids


def test_distinct_words_are_encoded_together():
    """Calls for every single word took most of the time where texts hold many different ones."""
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = " ".join(f"{a}{b}{c}\u00e9***" for a in "abcdefghijklm" for b in "nopqrstuvwxyz" for c in "aeiouy")
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    try:
        ids = encoder.encode([text.encode()])[0]
    finally:
        sys.setprofile(None)
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(calls) < len(text.split())


def test_water_filling_meets_caps():
    sizes, weights = {"a": 100, "b": 10, "c": 50}, {"a": 1.0, "b": 5.0, "c": 1.0}
    assert mixing.water_fill(sizes, weights, 150, 2) == {"b": 20, "a": 65, "c": 65}
    assert mixing.water_fill(sizes, weights, 1000, 2) == {"a": 200, "b": 20, "c": 100}


def test_mix_reaches_its_targets(docs, rows, empty):
    takes = mixing.mix_takes(docs)
    got = takes.toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 2 * got["size"]).all()
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    own = mixed.toPandas()
    own["n"] = own["text"].map(lambda t: len(t.split()))
    targets = got.groupby("source_size")["target"].first()
    assert own["n"].sum() == got["taken"].sum() and abs(targets.sum() - got["taken"].sum()) <= len(targets) + 2
    assert sorted(mixing.mix_takes(docs).collect(), key=str) == sorted(takes.collect(), key=str)
    assert mixing.mix_takes(empty).count() == mixing.mixed(empty).count() == 0


def test_open_windows_keep_no_more_than_their_pieces():
    packer = packing.Packer(0, 8)
    closed = list(packer.add((1, 20), np.arange(20, dtype=np.uint32)))
    held = [ids for level in packer.open for pieces in level for _, _, ids in pieces]
    assert len(closed) == 2 and [ids.tolist() for ids in held] == [[16, 17, 18, 19]] and held[0].base is None


def test_words_are_counted_without_splitting(spark):
    texts = {None: 0, "": 0, " \t\n": 0, "a": 1, " a": 1, "a\r\n": 1, "\x0b a\x0cb  c ": 3, "a b   c": 3, "x\x1cy \x00": 2}
    rows = spark.createDataFrame([(t, n) for t, n in texts.items()], "text string, n long").select("n", mixing.word_count("text").alias("got"))
    assert all(r["n"] == r["got"] for r in rows.collect()) and "split(" not in rows._jdf.queryExecution().toString()
