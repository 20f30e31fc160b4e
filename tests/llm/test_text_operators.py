"""The text operators against brute force, exact round trips and held-out labels, on small made-up texts."""

import os
import random
import re
import tempfile
from itertools import combinations
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from casametrics.llm import decontamination, language_model, lines, packing, private_data, quality, search, simhash, token_files, toxicity
from casametrics.llm.components import connected_components

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, id int, words string, label string"
WORDS = "river stone cloud amber field north candle paper window garden silver bridge meadow harbor lantern".split()

#: Null, empty, blank and repeated texts, white space of many kinds, and a null key.
ODD = ["", None, " \n\t ", "one", "a  b\n\n c\x0bd  e", "É è ß 漢字 'tis it's <|endoftext|>", "a <|endoftext|> b<|endoftext|>c ", "one", "x" * 30_000]


def _text(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [_text(k) for k in range(30)]
    rows = [(k, t, 0, "w", "l") for k, t in enumerate(texts)] + [(None, "null key", 0, "w", "l")]
    return spark.createDataFrame(rows, SCHEMA)


def _ids(text, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_token_files_round_trip(spark, docs):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "ids")
    token_files.write_token_files(docs, path, TOKENIZER, end_id=2)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert [r.doc_id for r in found] == [None, *range(len(texts) - 1)]
    at = 0
    for row in found:
        assert row.start == at
        assert bytes(row.ids) == _ids(texts[row.doc_id], 2).tobytes()
        at += row.n_tokens


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 150_001, dtype=np.uint32)
    assert (token_files.restore_planes(*token_files.shuffle_planes(ids)) == ids).all()
    assert len(token_files.restore_planes(*token_files.shuffle_planes(ids[:0]))) == 0


def test_packing_holds_every_id_once_without_overlap(docs):
    rows = packing.pack_documents(docs, TOKENIZER, end_id=1, capacity=64).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for doc_id, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in pieces) == _ids(text, 1).tobytes()
    sequences = {}
    for row in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(row.sequence_id, 0) == row.offset
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 64


def test_packing_with_a_small_memory_gives_the_same_pieces(docs):
    whole, small = (packing.pack_documents(docs, TOKENIZER, end_id=1, **some).collect() for some in ({}, {"cached_pieces": 2}))
    assert sorted(map(repr, small)) == sorted(map(repr, whole))


def test_rows_without_an_id_are_dealt_over_all_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    docs = spark.createDataFrame([(None, "one" if k % 2 else f"text {k}") for k in range(2000)], "doc_id long, text string")
    rows = packing.pack_documents(docs, TOKENIZER, end_id=1, capacity=64).collect()
    assert len(rows) == 2000 and np.bincount([r.sequence_id >> 32 for r in rows]).max() < 200


def test_best_fit_takes_the_tightest_window():
    lengths = np.random.default_rng(2).integers(1, 101, 500)
    window, _ = packing.best_fit_decreasing(lengths, 100)
    rooms, expected = [], []
    for n in sorted(lengths.tolist(), reverse=True):
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms[rooms.index(min(fitting))] -= n
        else:
            rooms.append(100 - n)
        expected = rooms
    assert sorted(100 - np.bincount(window, lengths)) == sorted(expected)


def test_near_duplicates_match_all_pairs(spark, docs):
    near = [(100 + k, _text(3, 400).replace(WORDS[k], "changed", 1), 0, "w", "l") for k in range(8)]
    rows = simhash.near_duplicates(docs.union(spark.createDataFrame(near, SCHEMA))).where("doc_id is not null").collect()
    bits, root = {r.doc_id: r.bits & (1 << 64) - 1 for r in rows}, {}
    for a in sorted(bits):
        linked = {root[b] for b in root if (bits[a] ^ bits[b]).bit_count() <= 2}
        root[a] = min([a, *linked])
        root = {k: root[a] if v in linked else v for k, v in root.items()}
    assert {r.doc_id: r.component_id for r in rows} == root
    assert root[1] == 0 and bits[0] == 0


def test_every_close_pair_of_fingerprints_is_linked(spark):
    source = random.Random(4)
    base = source.getrandbits(64)
    values = {base} | {base ^ 1 << a ^ 1 << b for a in range(0, 64, 3) for b in range(a, 64, 5)} | {source.getrandbits(64) for _ in range(50)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long")).distinct().collect()
    mask = (1 << 64) - 1
    assert {(r.low, r.high) for r in found} == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 2}


def test_signatures_of_fingerprints_are_not_broadcast(spark, capsys):
    simhash.linked_fingerprints(spark.range(100).select(F.xxhash64("id").alias("bits"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 120)] + [(7, 7), (None, 3)]
    found = {r.vertex: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 120), 100)}


def test_leaks_survive_single_substitutions(spark):
    item = " ".join(f"word{k}" for k in range(30))
    changed = " ".join(f"word{k}" if k % 6 else "other" for k in range(30)).upper()
    texts = [f"before {item} after", f"before, {changed}!", _text(1), " ".join(item.split()[:9]), None, ""]
    docs = spark.createDataFrame([(k, t, 0, "w", "l") for k, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(docs, items).collect()} == {(0, 1), (1, 1)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()) == [2, 3, 4, 5]
    assert decontamination.benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_leaks_survive_substitutions_wherever_they_stand(spark):
    texts, leaked = [], set()
    for size in (7, 10, 13, 15):
        for places in combinations(range(size), 2 if size > 9 else 1):
            leaked.add((len(texts), size))
            texts.append("before " + " ".join("other" if k in places else f"word{size}x{k}" for k in range(size)) + " after")
    texts.append(" ".join("other" if k in (2, 6, 10) else f"word13x{k}" for k in range(13)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(size, " ".join(f"word{size}x{k}" for k in range(size))) for size in (7, 10, 13, 15)]
    found = decontamination.benchmark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaked


def test_short_items_leak_where_all_their_words_stand_in_a_row(spark):
    texts = ["say Hello, world again", "hello brave world", "hello world", "one two three four five six", "one two three four five other six", "answer: 42", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, "hello world"), (2, "one two three four five six"), (3, "42"), (4, "nowhere to be found"), (5, "")]
    found = decontamination.benchmark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.doc_start, r.equal_words) for r in found} == {(0, 1, 1, 2), (2, 1, 0, 2), (3, 2, 0, 6), (5, 3, 1, 1)}


def test_language_model_counts_and_probabilities(docs):
    rows = {r.doc_id: r for r in language_model.score_documents(docs, "doc_id % 3 <> 0").collect()}
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in docs.collect()}
    lower = {k: ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in v] for k, v in texts.items()}
    seen = [w for k, v in lower.items() if k is not None and k % 3 for w in [*v, "\n"]]
    spread = len(seen) + 0.1 * (len(set(seen)) + 1)
    for key, words in lower.items():
        counts = [seen.count(w) for w in [*words, "\n"]]
        assert rows[key].n_tokens == len(counts) and rows[key].n_known == sum(c > 0 for c in counts)
        assert rows[key].base_score == pytest.approx(sum(log10((c + 0.1) / spread) for c in counts))
        assert rows[key].score < 0 and rows[key].train_tokens == len(seen)


@pytest.mark.parametrize("entries", [0, 40])
def test_a_model_too_large_for_the_tasks_gives_the_same_scores(docs, monkeypatch, entries):
    whole = {r.doc_id: r for r in language_model.score_documents(docs, "doc_id % 5 = 0").collect()}
    monkeypatch.setattr(language_model, "TRIE_ENTRIES", entries)
    for row in language_model.score_documents(docs, "doc_id % 5 = 0").collect():
        assert row[:4] == whole[row.doc_id][:4]
        assert row[4:] == pytest.approx(whole[row.doc_id][4:])


def test_symbols_of_a_context_share_at_most_one():
    order, key = np.array([1, 1, 1, 0]), np.array([97 << 8 | 98, 97 << 8 | 99, 98 << 8 | 97, 97], np.uint64)
    trie = language_model.build_trie(order, key, np.array([5, 1, 2, 3]))
    for context in (97, 98, 100):
        symbols = np.arange(256, dtype=np.uint64) | np.uint64(context << 8)
        assert (10 ** trie.score(np.ones(256, np.int64), symbols)).sum() == pytest.approx(1, abs=0.01)


def test_labels_are_learnt_for_unseen_texts(spark):
    rows = [(k, _text(k) + (" vile rotten" if k % 4 == 0 else ""), 0, "w", "l") for k in range(400)]
    rows += [(400 + k, _text(k).upper().replace(" ", "!! "), 0, "w", "l") for k in range(100)] + [(999, None, 0, "w", "l")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(k, int(k < 400), int(k % 4 == 0 and k < 400)) for k in range(0, 500) if k % 5], "doc_id long, quality int, toxic int")
    toxic = {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()}
    assert len(toxic) == 501 and all(toxic[k] == (k % 4 == 0) for k in range(0, 400, 5))
    statistics = quality.text_statistics(docs)
    good = {r.doc_id: r.s for r in statistics.select("doc_id", quality.train_quality(statistics, labels).alias("s")).collect()}
    assert all((good[k] >= 0.5) == (k < 400) for k in range(0, 500, 5)) and 0 <= good[999] <= 1
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels.limit(0))).first().score == 0.5


def test_lines_above_the_ratio_go(spark):
    rows = [(k, "h", f"menu\n\ntext {k}\n menu ", "c") for k in range(20)] + [(20, "h", "menu", "c"), (21, None, None, "c"), (22, "g", "menu\nx", "c")]
    pages = spark.createDataFrame(rows, "page long, site string, text string, line string")
    found = {r.page: r.text for r in lines.drop_boilerplate_lines(pages, key="page", host="site").collect()}
    assert found == {**{k: f"\ntext {k}" for k in range(20)}, 20: "", 21: None, 22: "menu\nx"}


def test_copies_keep_their_lines_and_pages_of_boilerplate_do_not(spark):
    copy = "first line\nsecond line"
    texts = [f"menu\ntext {k}\nfooter" for k in range(20)] + [copy] * 30 + ["menu\nfooter"] * 5
    pages = spark.createDataFrame([(k, "h", t) for k, t in enumerate(texts)], "page long, site string, text string")
    found = {r.page: r.text for r in lines.drop_boilerplate_lines(pages, key="page", host="site").collect()}
    assert found == {k: f"text {k}" if k < 20 else copy if k < 50 else "" for k in range(55)}


def test_lines_on_a_few_percent_of_a_host_go_and_clean_ones_stay(spark):
    kept = {k: f"text {k}" + ("\nquoted" if k < 4 else "") for k in range(400)}
    rows = [(k, "h", f"{t}\nbanner" if k % 33 == 0 else t) for k, t in kept.items()]
    pages = spark.createDataFrame(rows, "page long, site string, text string")
    assert {r.page: r.text for r in lines.drop_boilerplate_lines(pages, key="page", host="site").collect()} == kept


def test_nearest_vectors_match_brute_force(spark):
    source = np.random.default_rng(3)
    vectors = source.integers(-99, 99, (300, 8))
    vectors[100:130] = vectors[7]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (None, [1, 2])]
    found = search.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id % 50 = 0").collect()
    for query in range(0, 300, 50):
        scores = sorted((-int(v @ vectors[query]), k) for k, v in enumerate(vectors) if k != query)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == scores


def test_blocks_of_queries_are_not_broadcast(spark, capsys):
    vectors = spark.range(100).select(F.col("id").alias("vec_id"), F.array("id", F.lit(1).cast("long")).alias("vector"))
    search.top_inner_products(vectors, "vec_id % 50 = 0").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tasks_send_few_vectors_beside_the_sample(spark, monkeypatch):
    monkeypatch.setattr(search, "SAMPLE_VECTORS", 16)
    rows = spark.range(1000, numPartitions=20).select(F.col("id").alias("vec_id"), F.array((F.col("id") * 37) % 101, F.lit(3).cast("long")).alias("vector"))
    assert 16 <= search.likely_sample(rows, 1000).count() <= 160
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in search.top_inner_products(rows, "vec_id % 50 = 0", k=3).collect()}
    for query in range(0, 1000, 50):
        scores = sorted((-((query * 37 % 101) * (x * 37 % 101) + 9), x) for x in range(1000) if x != query)
        assert [found[query, n] for n in (1, 2, 3)] == [(x, -score) for score, x in scores[:3]]


def test_repeated_rows_count_once_and_most_candidates_stay_unscored(spark):
    source, scored = np.random.default_rng(6), []
    vectors = source.integers(-30, 30, (20, 32))[np.arange(1000) % 20] + source.integers(-6, 6, (1000, 32))
    ids = np.arange(1000)
    pivots = search.choose_pivots(vectors.astype(float))
    places = search._places(vectors.astype(float), *pivots)
    block = {"ids": ids.tobytes(), "vectors": vectors.astype(float).tobytes(), "places": places.tobytes()}
    first = {"ids": ids[:50].tobytes(), "vectors": vectors[:50].astype(float).tobytes(), "places": places[:50].tobytes(), "least": np.full(50, -np.inf).tobytes()}
    for query_id, found, scores, count in search._search_block(first, block, 5):
        expected = sorted((-int(v @ vectors[query_id]), k) for k, v in enumerate(vectors) if k != query_id)[:5]
        assert [(-s, k) for k, s in zip(found, scores, strict=True)] == expected
        scored.append(count)
    assert np.mean(scored) < 300
    rows = [(k % 7, [k % 7, 1]) for k in range(21)]
    found = search.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id = 3", k=3).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 6, 19), (2, 5, 16), (3, 4, 13)]


def test_private_data_keeps_pattern_matches(spark):
    # All made up for the test.
    text = "mail a.b@example.com, call +1 (555) 010-0199, ip 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111 é"
    docs = spark.createDataFrame([(k, t, 0, "w", "l") for k, t in enumerate([text, None, "", "no data", text])], SCHEMA)
    rows = {r.doc_id: r for r in private_data.find_private_data(docs, private_data.train_private_data(docs)).collect()}
    found = [(s.kind, text[s.start : s.stop]) for s in rows[0].pattern_spans]
    assert found == [("email", "a.b@example.com"), ("phone", "+1 (555) 010-0199"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111")]
    assert set(rows[0].pattern_spans) <= set(rows[0].spans) and rows[4].spans == rows[0].spans
    assert rows[1].spans == rows[2].spans == rows[3].spans == []


def test_long_runs_of_numbers_are_cut_alike_in_blocks_of_any_size(monkeypatch):
    # Made-up numbers and addresses.
    draw = random.Random(4)
    text = "".join(draw.choice(["12", "4111", " ", "-", ".", "@", "ab", "+1", " plain words between them, "]) for _ in range(3000))
    weights = np.random.default_rng(2).normal(0, 1, (len(private_data.KINDS), private_data.FEATURES))
    found = []
    for size in (1, 7, 256, 100_000):
        monkeypatch.setattr(private_data, "BLOCK_TOKENS", size)
        found.append(private_data.best_spans(text, weights))
    assert found[0] and all(x == found[0] for x in found)


def test_chosen_spans_score_highest_of_all_cuts():
    weights = np.random.default_rng(6).normal(0, 1, (len(private_data.KINDS), private_data.FEATURES))
    for text in ("a 12-3 b@c", "7", "x", "", "1 2 3 4", "+1 (2) 3", "aa.bb@cc.dd 5"):
        scores = {}
        for passage in private_data.passages(text):
            for (i, j), score in zip(passage.spans, (passage.features @ weights.T).max(axis=1), strict=True):
                scores[passage.edges[i], passage.edges[j]] = score

        def best(at):
            return max([0.0, *(score + best(b) for (a, b), score in scores.items() if a >= at)])

        found = private_data.best_spans(text, weights)
        assert all(a[2] <= b[0] for a, b in zip(found, found[1:]))
        assert sum(scores[a, b] for a, _, b in found) == pytest.approx(best(0))


def test_spans_may_start_far_before_the_first_digit():
    # A made-up address.
    text = "to " + "long" * 50 + "." + "name" * 50 + "@example.com now"
    assert list(private_data.regions(text)) == [(0, len(text))]
    assert list(private_data.regions("a " * 50 + "1" + " a" * 50)) == [(87, 114)]


def test_equal_documents_are_dealt_over_all_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    docs = spark.createDataFrame([(7, "same text")] * 400 + [(None, f"text {k}") for k in range(400)], "doc_id long, text string")
    pieces = packing.pack_documents(docs, TOKENIZER, end_id=1).selectExpr("sequence_id >> 32 as part").groupBy("part").count().collect()
    assert sum(r["count"] for r in pieces) == 800 and len(pieces) >= 16 and max(r["count"] for r in pieces) < 120


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert packing.pack_documents(none, TOKENIZER, end_id=1).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert language_model.score_documents(none, "true").count() == 0
    assert private_data.find_private_data(none, private_data.train_private_data(none)).count() == 0
    assert search.top_inner_products(none.selectExpr("doc_id vec_id", "array(doc_id) vector"), "true").count() == 0
