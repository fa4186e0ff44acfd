"""Training data operators against brute force, exact round trips and held-out accuracy on small rows."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from changelake.llm.chat_format import chat_digests, format_chats, read_chats
from changelake.llm import components, embedding_dedup
from changelake.llm.components import connected_components
from changelake.llm.decontaminate import mark_contamination
from changelake.llm.embedding_dedup import link_embeddings
from changelake.llm.language_model import score_texts
from changelake.llm.near_duplicates import link_near_duplicates
from changelake.llm.repeats import stored
from changelake.llm.substring_dedup import drop_repeated_passages
from changelake.llm.suffix_dedup import blind_trie_order, drop_repeated_bytes
from changelake.llm.tokenize import RANK_FILE, Codec, decode_tokens, encode_texts, token_digests
from changelake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from changelake.llm.warc import normalise_archives, payload_digest, read_records, write_archives
from corpus_pipeline import cut_repeated_passages, drop_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, empty ones, copies, edited copies, a shared passage, one very long text."""
    rng = random.Random(7)
    base = [words(rng, rng.choice([3, 40, 120])) for _ in range(40)]
    edited = [[*b[:50], "changed", *b[51:]] for b in base if len(b) > 100][:6]
    shared = words(rng, 60)
    rows = base + edited + [base[1], base[1]] + [[*b[:5], *shared, *b[5:]] for b in base[:4]] + [words(rng, 20_000, 10**6)]
    out = [(i, " ".join(r) if i % 3 else "\n".join(r)) for i, r in enumerate(rows)]
    return [*out, (900, None), (901, ""), (902, " \n "), (903, "lone")]


def covered_by_repeats(rows, window):
    """Which symbols of each row a repeated window covers, by listing every window."""
    seen = Counter(tuple(r[i : i + window]) for r in rows for i in range(len(r) - window + 1))
    out = []
    for r in rows:
        gone = [False] * len(r)
        for i in range(len(r) - window + 1):
            if seen[tuple(r[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        out.append(gone)
    return out


def test_repeated_passages_match_brute_force(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id int, text string").withColumn("doc", F.lit("clashes"))
    found = {r["doc_id"]: r for r in drop_repeated_passages(docs).collect()}
    split = [WORD.findall(t or "") for _, t in texts]
    for (key, _), own, gone in zip(texts, split, covered_by_repeats(split, 35), strict=True):
        row = found[key]
        assert (row["n_words"], row["n_removed"]) == (len(own), sum(gone))
        assert WORD.findall(row["kept"]) == [w for w, g in zip(own, gone, strict=True) if not g]


def test_repeated_bytes_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, None if i % 9 == 0 else "".join(rng.choice("aé") for _ in range(rng.randrange(40)))) for i in range(80)]
    rows += [(7, "a" * 28)] * 2
    found = drop_repeated_bytes(spark.createDataFrame(rows, "doc_id int, text string"), window=12, anchor=5)
    raw = [(t or "").encode() for _, t in rows]
    wanted = [
        (key, len(t), sum(g), len(re.findall("1+", "".join("01"[x] for x in g))), bytes(b for b, x in zip(t, g) if not x))
        for (key, _), t, g in zip(rows, raw, covered_by_repeats(raw, 12), strict=True)
    ]
    got = [(*r[:4], bytes(r["kept"])) for r in found.collect()]
    assert sorted(got) == sorted(wanted)


def test_blind_trie_sorts():
    rng = random.Random(1)
    for _ in range(200):
        some = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(8))) for _ in range(rng.randrange(1, 20))]
        assert [some[i] for i in blind_trie_order(some)] == sorted(some)


def test_near_duplicates_match_brute_force(spark, texts):
    found = {r["doc_id"]: r for r in link_near_duplicates(spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    runs = {}
    for key, text in texts:
        own = WORD.findall(text or "")
        runs[key] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    links = {k: {j for j in runs if j != k and runs[k] and len(runs[k] & runs[j]) >= 0.8 * len(runs[k] | runs[j])} for k in runs}
    assert {k: r["n_links"] for k, r in found.items()} == {k: len(v) for k, v in links.items()}
    for key, others in links.items():
        assert {found[o]["group_id"] for o in others} <= {found[key]["group_id"]}
        assert found[key]["kept"] == (found[key]["group_id"] == key)


def test_repeated_rows_keep_one_whole_text(spark):
    rng = random.Random(12)
    twice, unnamed, one, other, late = (" ".join(words(rng, 80, 10**6)) for _ in range(5))
    # Ids 3 and 4 stand for two texts each, one of which repeats that of a smaller id.
    rows = [(9, late), (1, twice), (1, twice), (None, unnamed), (None, unnamed), (2, one), (3, one), (3, other), (4, late), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    left = cut_repeated_passages(spark, drop_near_duplicates(spark, docs, ""), "").collect()
    wanted = [(1, twice), (None, unnamed), (2, one), (3, other), (4, late), (5, "")]
    assert Counter((r["doc_id"], r["text"]) for r in left) == Counter(wanted)


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    vectors = [(i, (centres[i % 12] * (i + 1) + rng.normal(size=8) * 0.12 * (i + 1)).tolist()) for i in range(150)]
    odd = [(200, None), (201, []), (202, [0.0] * 8), (203, [float("nan")] * 8), (204, [None] * 8), (205, [1.0, 2.0]), (206, [1e300] * 8)]
    found = {r["vec_id"]: r for r in link_embeddings(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in vectors])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    assert [found[i]["n_links"] for i in range(150)] == (near.sum(axis=1) - 1).tolist()
    for i, j in zip(*np.nonzero(near), strict=True):
        assert found[i]["component_id"] == found[j]["component_id"]
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k, _ in odd)


def test_vectors_are_stored_once_however_many_blocks_they_meet(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 40)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 8)
    kept = []
    monkeypatch.setattr(embedding_dedup, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    vectors = np.random.default_rng(5).normal(size=(120, 6)).astype(np.float32)
    vectors[60:90] = vectors[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {r["vec_id"]: r["n_links"] for r in link_embeddings(rows).collect()}
    unit = embedding_dedup.unit_rows(vectors.astype(np.float64))
    assert [found[i] for i in range(120)] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()
    assert kept[0].count() > 10 and kept[0].selectExpr("sum(length(vectors))").first()[0] == vectors.nbytes


@pytest.mark.parametrize("n", [1, 9, 64])
def test_every_pair_of_a_cell_meets_once(spark, monkeypatch, n):
    monkeypatch.setattr(components, "VISITORS", 6)
    rows = [(1, i, i + 1, bytes([i]), i >= n - n // 4) for i in range(n)]
    cells = spark.createDataFrame([*rows, (2, 900, 1, b"a", True)], "cell long, id long, weight long, payload binary, guest boolean")
    everyone = lambda some, others: np.ones((len(some), len(others)), bool)
    counts, links = components.links_within(cells, list, everyone, block_rows=5)
    found = {r["id"]: r["n_links"] for r in counts.collect()}
    home, guests = n - n // 4, n // 4
    total = lambda ids: sum(i + 1 for i in ids)
    wanted = {i: total(range(n if i < home else home)) - (i + 1 if i < home else 0) for i in range(n)}
    assert found == {i: w for i, w in wanted.items() if w}
    if n > 1:
        assert {r["component"] for r in connected_components(links).collect()} == {0}


def test_long_words_that_hash_alike_stay_apart(spark):
    """Words built so that sums of powers modulo 2^64 cannot tell them apart (the Thue-Morse sequence)."""
    bits = [bin(i).count("1") % 2 for i in range(4096)]
    one, other = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    around = words(random.Random(2), 39, 10**6)
    docs = [(i, " ".join([*around[:20], word, *around[20:]])) for i, word in enumerate((one, other))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert [r["n_removed"] for r in drop_repeated_passages(frame).collect()] == [0, 0]
    assert [r["n_links"] for r in link_near_duplicates(frame).collect()] == [0, 0]


def test_nearest_examples_equal_plain_cosines():
    rng = np.random.default_rng(6)
    n, size = 5000, 40
    dense = rng.random((n, size)) * (rng.random((n, size)) < 0.1)
    dense[dense.sum(axis=1) == 0, 0] = 1
    dense /= np.linalg.norm(dense, axis=1)[:, None]
    rows, terms = np.nonzero(dense)
    model = ToxicityModel(np.arange(size, dtype=np.uint64), np.ones(size), rows, terms, dense[rows, terms], np.zeros(n, int), 0.0)
    for asked in dense[:40]:
        found = model.nearest(np.flatnonzero(asked), asked[asked > 0])
        cosines = dense @ asked
        assert np.allclose([s for _, s in found], np.sort(cosines)[::-1][: len(found)])
        assert np.allclose([cosines[i] for i, _ in found], [s for _, s in found])
        assert len(found) == min(15, (cosines > 0).sum())


def test_components_of_a_long_chain(spark):
    chain = list(range(300))
    random.Random(4).shuffle(chain)
    links = spark.createDataFrame([*zip(chain[:-1], chain[1:], strict=True), (1000, 1001)], "a long, b long").repartition(7)
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(300)} | {(1000, 1000), (1001, 1000)}


def test_tokens_round_trip(spark):
    odd = ["a b", None, "", "</s> é　\x1c ñ's\n\n  x", " " * 1_500_000 + "a", "b " + "\n" * 3_000_000 + " c  " + " " * 90_000, "b" * 200_000, "it's  " * 30_000]
    docs = spark.createDataFrame(list(enumerate(odd)), "doc_id int, text string")
    rows = decode_tokens(encode_texts(docs, RANKS), RANKS).collect()
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in rows)
    plain = Codec.of(open(RANKS, "rb").read()).encoding
    assert rows[7]["tokens"] == plain.encode_ordinary(odd[7])
    first = token_digests(docs, RANKS).where("doc_id = 0").first()
    assert first["ids_sha256"] == hashlib.sha256(" ".join(map(str, rows[0]["tokens"])).encode()).hexdigest()


def test_chats_come_back_exactly(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 1, "user", "a<|end|><\\|b"), (1, 2, "user", None), (1, 3, "assistant", "\\<s>[\\/INST]|>"), (2, None, None, "")]
    chats = format_chats(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    back = {r[0]: [tuple(t) for t in r[1]] for r in chats.select("conv_id", read_chats(F.col("formatted"))).collect()}
    assert back == {1: [("user", "a<|end|><\\|b"), ("user", ""), ("assistant", "\\<s>[\\/INST]|>")], 2: [("", "")]}
    assert chats.where("conv_id = 1").first()["formatted"].count("<|turn|>") == 2
    assert chat_digests(chats).where("conv_id = 1").first()["loss_sha256"] == hashlib.sha256(turns[2][3].encode()).hexdigest()


def test_archives_come_back_by_offset(spark, tmp_path):
    rows = [(3, "http://a/ b", "same"), (1, None, "same"), (2, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.0\r\n" * 1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    index = normalise_archives(write_archives(pages, str(tmp_path / "raw")), str(tmp_path / "new"))
    found = {int(r["record_id"].split(":")[-1]): r for r in read_records(index).collect()}
    assert {k: r["record_type"] for k, r in found.items()} == {1: "response", 2: "response", 3: "revisit", 4: "revisit", 5: "response"}
    assert found[3]["refers_to"] == "urn:page:1" and found[3]["payload_bytes"] == 4
    assert bytes(found[5]["payload"]).decode() == rows[4][2]
    assert payload_digest(b"same") == base64.b32encode(hashlib.sha1(b"same").digest()).decode() == found[3]["payload_digest"]


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(5)
    items = [(i, " ".join(words(rng, 30))) for i in range(8)]
    edited = items[2][1].split()
    edited[7], edited[20] = "other", "Words,"
    docs = [(1, "x " * 50 + items[0][1].upper() + " y"), (2, " ".join(edited)), (3, " ".join(words(rng, 500))), (4, None), (5, "")]
    marked = mark_contamination(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame([*items, (9, None)], "item_id int, text string")
    )
    found = {r["doc_id"]: [(m["item_id"], m["first_word"]) for m in r["contamination"]] for r in marked.collect()}
    assert found == {1: [(0, 50)], 2: [(2, 0)], 3: [], 4: [], 5: []}


def test_benchmark_items_are_found_however_edits_are_spread(spark):
    # Made-up items and edited copies of them, among texts of the same words.
    rng = random.Random(11)
    items = [words(rng, n, 3000) for n in (30, 30, 11, 40, 3)]
    change = lambda item, places: [f"new{i}" if i in places else w for i, w in enumerate(item)]
    copies = {
        1: (0, change(items[0], {4, 9, 14, 19, 24}), 45 / 60),
        2: (1, change(items[1], set(range(3, 30, 4))), 39 / 60),
        3: (2, change(items[2], {2, 5, 8}), 13 / 22),
        4: (3, [w for i, word in enumerate(items[3]) for w in (word, f"more{i}")], 41 / 80),
        5: (4, change(items[4], {1}), 3 / 6),
        6: (0, items[0], 1.0),
    }
    docs = [(k, " ".join([*words(rng, 70, 3000), *copy, *words(rng, 70, 3000)])) for k, (_, copy, _) in copies.items()]
    marked = mark_contamination(
        spark.createDataFrame(docs, "doc_id int, text string"),
        spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id int, text string"),
    )
    found = {r["doc_id"]: {m["item_id"]: m["similarity"] for m in r["contamination"]} for r in marked.collect()}
    assert found == {k: {item: pytest.approx(similarity)} for k, (item, _, similarity) in copies.items()}


def test_toxicity_on_held_out_rows(spark):
    # Made-up words: "vile" stems mark the texts labelled toxic.
    rng = random.Random(6)
    make = lambda bad: " ".join([*words(rng, 60), *(f"vile{rng.randrange(50)}" for _ in range(3 * bad))])
    rows = [(make(i % 5 == 0), int(i % 5 == 0)) for i in range(400)]
    labelled = spark.createDataFrame([*rows, (None, 1), ("", None)], "text string, toxic int")
    fresh = [(make(i % 2), i % 2) for i in range(60)]
    docs = spark.createDataFrame([*fresh, (None, 0), ("", 0)], "text string, score int")
    scored = score_toxicity(docs.withColumnRenamed("score", "wanted"), fit_toxicity(labelled)).collect()
    assert all(r["predicted"] == r["wanted"] and 0 <= r["score"] <= 1 for r in scored)
    unlabelled = fit_toxicity(labelled.limit(0))
    assert {r["score"] for r in score_toxicity(docs, unlabelled).collect()} == {0.0}


def test_rare_toxic_words_are_learned(spark):
    # Made-up words: each of ten marks the texts labelled toxic, and only four of them.
    rng = random.Random(8)
    marks = [letter * 3 + "mark" for letter in "abcdefghij"]
    rows = [(" ".join([*words(rng, 40), *([marks[i // 10 % 10]] if i % 10 == 0 else [])]), int(i % 10 == 0)) for i in range(400)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    fresh = [(" ".join([*words(rng, 40), *mark]), int(bool(mark))) for mark in [[m] for m in marks] + [[]] * 30]
    scored = score_toxicity(spark.createDataFrame(fresh, "text string, wanted int"), model).collect()
    assert [r["predicted"] for r in scored] == [r["wanted"] for r in scored]


def test_language_model_beats_word_frequencies(spark, texts):
    docs = spark.createDataFrame([(k, t) for k, t in texts if k != 50], "doc_id int, text string")
    scores = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    tokens = {k: [*WORD.findall((t or "").lower()), ""] for k, t in texts if k != 50}
    counts = Counter(w for k, own in tokens.items() if k % 5 != 1 for w in own)
    total = sum(counts.values())
    for key, own in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert scores[key]["n_known"] == sum(counts[w] > 0 for w in own) and scores[key]["train_tokens"] == total
        assert scores[key]["base_score"] == pytest.approx(base)
    held = [scores[k] for k in scores if k % 5 == 1]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_passages(none).count() == drop_repeated_bytes(none).count() == 0
    assert link_near_duplicates(none).count() == score_texts(none, F.lit(True)).count() == 0
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert mark_contamination(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
