"""Text operators against brute force, exact round trips and held-out texts, on small tables made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import ann_forest, license_scan, line_rules, lm_filter, mixing, ngram_join, packing, sharding, token_files, url_filter
from bizlens.llm.tokens import WordEncoder, tokenizer_path

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, row int, shard string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts():
    """Prose of invented words, copies, near copies, blanks, a very long text and nulls."""
    rng = random.Random(5)
    vocabulary = ["the", "of", "and"] * 8 + ["".join(rng.choices("aeioustrn", k=rng.randint(2, 7))) for _ in range(400)]
    texts = []
    for _ in range(30):
        base = rng.choices(vocabulary, k=rng.choice([5, 12, 60, 150, 400]))
        texts.append(" ".join(base) + ".")
        for _ in range(3):
            near = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 60))):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            texts.append(" ".join(near) + ".")
    return [*texts, None, "", "  \n\t ", "One", "Two words", "ÉTÉ É été\x0bx", "same line\nsame line\n\nother", " ".join(rng.choices(vocabulary, k=30000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "é"][min(i % 7, 3)], i, "x") for i, t in enumerate(made_up_texts())]
    rows += [(3, rows[3][1], "a", 900, "x"), (3, rows[3][1], "a", 900, "x"), (None, "No id here.", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_rules_match_plain_counts(docs, empty):
    for r in line_rules.judge_lines(docs).collect():
        text = r["text"] or ""
        w = words(text)
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        twice = {x for x, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, x in enumerate(windows) if x in twice for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert not (r["base_failed"] and r["kept"])
    assert line_rules.judge_lines(empty).count() == 0


def test_lines_of_menus_and_boilerplate_go(spark):
    prose = "The river was high that spring, and the mill stood idle for weeks. " * 6
    menu = "Home | News | Sport | Weather | Contact"
    rows = [(1, prose + "\n" + menu), (2, prose[:67] + "\n" + "\n".join([menu] * 12))]
    judged = {r["doc_id"]: r for r in line_rules.judge_lines(spark.createDataFrame(rows, "doc_id long, text string"), max_repeated=1000).collect()}
    assert judged[1]["kept"] and judged[1]["clean_text"] == prose
    assert not judged[2]["kept"]


def test_similar_texts_form_the_groups_of_a_brute_force_join(docs, empty):
    rows = [(r["doc_id"], words((r["text"] or "").translate(LOWER))) for r in docs.collect()]
    sets = [(i, frozenset(tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))) if w else frozenset()) for i, w in rows]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 90 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((sets[i][0] for i in range(len(sets)) if group[i] == g and sets[i][0] is not None), default=None) for g in group}
    expected = Counter((i, len(x), least[g]) for (i, x), g in zip(sets, group, strict=True))
    found = ngram_join.link_documents(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == expected
    assert len({c for _, _, c in expected}) < len(docs.collect()) - 20
    assert ngram_join.link_documents(empty).count() == 0


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in ngram_join.link_documents(docs).select("doc_id", "component_id").collect()}
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 2)
    assert {tuple(r) for r in ngram_join.link_documents(docs).select("doc_id", "component_id").collect()} == whole


def test_shards_are_even_and_gapless_and_grow_into_the_new_one(docs):
    sized = docs.select("doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 8).alias("size"), F.crc32("text").alias("text_crc32"))
    sized = sized.withColumn("virtual_slot", sharding.virtual_slot(F.col("doc_id"), F.col("text_crc32")))
    loads = sharding.slot_loads(sized)
    first = sharding.assign_slots(loads, 4).cache()
    grown = sharding.add_shard(first, loads, 4).withColumnRenamed("shard", "later")
    placed = sharding.place_records(sized, first, loads).collect()
    assert len(placed) == docs.count()
    for shard in range(4):
        places = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert places == list(range(len(places)))
    assert first.join(grown, "virtual_slot").where("later != shard and later != 4").count() == 0


def test_equal_rows_spread_over_all_shards(spark, tmp_path, empty):
    mixed = spark.range(20000).select(F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(7).alias("doc_id"), F.lit(100).cast("long").alias("size"), F.lit(1).cast("long").alias("text_crc32"))
    records = sharding.store_records(mixed, str(tmp_path / "records"))
    loads = sharding.slot_loads(records)
    placed = sharding.place_records(records, sharding.assign_slots(loads, 24), loads)
    sizes = [r["count"] for r in placed.groupBy("shard").count().collect()]
    assert sum(sizes) == 20000 and len(sizes) == 24 and max(sizes) - min(sizes) <= 10
    nothing = empty.select("doc_id", F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("text_crc32"))
    assert sharding.store_records(nothing, str(tmp_path / "none")).count() == 0


def test_mixture_meets_water_filled_targets(docs, empty):
    sized = docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("long").alias("size"))
    rows = mixing.mix_sources(sized).collect()
    sizes = Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, free, left = {s: 1 + i % 3 for i, s in enumerate(order)}, {}, set(order), sum(sizes.values())
    while over := {s for s in free if left * weight[s] / sum(weight[x] for x in free) > 3 * sizes[s]}:
        target |= {s: 3 * sizes[s] for s in over}
        left, free = left - sum(3 * sizes[s] for s in over), free - over
    target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    for s in order:
        mine = [r for r in rows if r["source"] == s]
        assert mine[0]["target"] == pytest.approx(target[s])
        assert sum(r["taken"] for r in mine) == round(mine[0]["target"])
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in mine)
    assert Counter(map(tuple, rows)) == Counter(map(tuple, mixing.mix_sources(sized.repartition(5)).collect()))
    assert mixing.mix_sources(empty.select("doc_id", "source", F.lit(0).cast("long").alias("size"))).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_memory_gives_the_tokenizers_ids(name):
    with open(tokenizer_path(name), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    rng = random.Random(2)
    odd = ["".join(rng.choices(" \n\t.,'sStTaAbé1%|́!\x1c ", k=rng.randrange(30))) for _ in range(3000)]
    for text in [*(t or "" for t in made_up_texts()), *odd, "it's <|endoftext|>. a<|endoftext|>b", "İstanbul ΣΑΣ"]:
        ids = np.frombuffer(encoder.encode(text), "<u2").tolist()
        assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_rebuild_every_document(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = WordEncoder(file.read()).tokenizer
    pieces = packing.pack_documents(docs.where("doc_id is not null and (row is null or row < 900)"), path, length=256).collect()
    stream = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert len(stream.setdefault(p["sequence_id"], [])) == p["offset"]
        stream[p["sequence_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert all(len(s) == 256 for k, s in stream.items() if k < max(stream))
    for r in docs.where("row < 900").collect():
        own = sorted((p["start"], p["ids"]) for p in pieces if p["doc_id"] == r["doc_id"])
        ids = np.frombuffer(b"".join(x for _, x in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]
    assert packing.pack_documents(empty, path).count() == 0


def test_token_files_read_back_in_order(docs, empty, spark, tmp_path):
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], dtype="<u4")
    assert token_files.read_code(*token_files.write_code(ranks), len(ranks)).tolist() == ranks.tolist()
    path = tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs, path, str(tmp_path / "full"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "full")).collect(), key=lambda r: r["start"])
    with open(path, encoding="utf-8") as file:
        tokenizer = WordEncoder(file.read()).tokenizer
    source = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    at = 0
    for r, s in zip(rows, source, strict=True):
        ids = [*tokenizer.encode(s["text"] or "", add_special_tokens=False).ids, 2]
        assert (r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (s["doc_id"], at, ids)
        at += len(ids)
    token_files.write_token_files(empty, path, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("most_exact", [4_000_000, 20])
def test_language_model_counts_exactly_and_helps_on_held_out_copies(docs, most_exact):
    training = F.coalesce(F.col("doc_id"), F.lit(0)) % 4 != 3
    rows = lm_filter.score_texts(docs, training, most_exact=most_exact).collect()
    texts = Counter()
    for r in docs.collect():
        texts[(r["doc_id"], tuple([*words((r["text"] or "").translate(LOWER)), "\n"]))] += 1
    counts = Counter(w for (i, t), n in texts.items() if (i or 0) % 4 != 3 for w in t * n)
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        (i is None, i, len(t), sum(w in counts for w in t), round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in t), 6))
        for (i, t), n in texts.items() for _ in range(n)
    )
    assert sorted((r["doc_id"] is None, r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in rows) == expected
    held = [r for r in rows if r["held_out"] and 50 < r["n_tokens"] < 1000]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_nearest_vectors_reach_high_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((6000, 24)) * rng.uniform(0.5, 2, (6000, 1))
    vectors[100:400] = vectors[100]
    odd = [(7001, None), (7002, [0.0] * 24), (7003, [float("nan")] * 24), (7004, [None] * 24), (20000, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    rows = ann_forest.nearest_vectors(table, F.col("vec_id") % 100 == 0, k=10).collect()
    hits = 0
    for q in range(0, 6000, 100):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(6000), -scores))[:10].tolist()
        found = [r["vec_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == q]
        assert len(found) == 10
        hits += len(set(best) & set(found))
    assert hits >= 0.9 * 600
    assert not {r["query_id"] for r in rows} & {7001, 7002, 7003, 7004, 20000}
    assert ann_forest.nearest_vectors(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_urls_follow_the_longest_rule_then_the_vocabulary(spark):
    cases = {
        "https://A.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "http://x.org/free-casino-bonus": ("x.org", "/free-casino-bonus", None, "block"),
        "http://x.org/casinos/casino": ("x.org", "/casinos/casino", None, "allow"),
        "http://x.org/xxx#a": ("x.org", "/xxx", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(u, "x") for u in cases], "url string, host string")
    for r in url_filter.judge_urls(table).collect():
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]]


def test_every_licence_name_is_found_and_contained_ones_are_dropped(spark, docs):
    texts = {
        "Licensed under the Apache License, Version 2.0.": ("apache", "apache,apache-2.0", 1),
        "GNU Lesser General Public License version 3": ("gpl", "gpl,lgpl-3.0", 1),
        "SPDX-License-Identifier: BSD-3-Clause": ("", "bsd-3-clause", 1),
        "MIT licenses are short": ("", "", 0),
        "mit license " * 3000: ("mit", "mit", 3000),
        None: ("", "", 0),
    }
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in license_scan.scan_licenses(table).collect():
        assert (r["base_labels"], r["labels"], len(r["findings"])) == texts[r["text"]]
    names = [line.split("|")[0] for line in license_scan.LICENSES.strip().splitlines()]
    rules = license_scan.signature_rules()
    assert {r["label"] for r in rules} >= set(names) and all(re.compile(r["pattern"]) for r in rules)
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for r in license_scan.scan_licenses(docs).collect():
        assert r["n_words"] == len(re.findall(pattern, (r["text"] or "").translate(LOWER)))


def test_every_licence_text_is_found_in_its_own_words(spark):
    texts = [line.split("|") for line in license_scan.TEXTS.strip().splitlines()]
    rows = [(label, words.replace(" ", between)) for label, words in texts for between in (" ", "\n")]
    for r in license_scan.scan_licenses(spark.createDataFrame(rows, "label string, text string")).collect():
        assert (r["label"], len(r["text"].split()) - 1, 1.0) in {(f["label"], f["last_word"], f["certainty"]) for f in r["findings"]}


def test_hashes_do_not_depend_on_the_machine():
    assert zlib.crc32(np.array([ngram_join.set_key(np.arange(5, dtype=np.uint64))], "<i8").tobytes()) == 344202803
