"""Corpus operators against brute-force versions and exact round trips, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from tests.conftest import spark
from trialrisk.llm import decontamination, language_model, packing, pu_learning, queries, sharding, simhash, staging, text_rules, token_ids, toxicity, warc
from trialrisk.llm.components import connected_components

ODD_TEXTS = [None, "", " \n\t ", "one", "Zwei Wörter", "x" * 50_000, "a b c " * 3_000, "é̂ 　 ẞ <|endoftext|> don't 12", "same text here", "same text here"]
SCHEMA = "text string, doc_id long, fingerprint string, label string, n_words int"


def rows(spark, texts):
    """Documents with columns whose names clash with those that the operators add."""
    return spark.createDataFrame([(t, i, "clash", None, i) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def sentences(n, seed=1, words=40):
    dice = random.Random(seed)
    return [" ".join("w%d" % dice.randrange(500) for _ in range(dice.randrange(1, words))) for _ in range(n)]


def simhash_slowly(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    texts = ODD_TEXTS + sentences(150)
    texts += [t.replace("w1", "w2", 1) for t in texts[10:60]] + texts[10:40]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(rows(spark, texts)).collect()}
    prints = [simhash_slowly(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        before = list(root)
        for i, j in combinations(range(len(texts)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {
        i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)
    }


def test_shard_links_connect_what_lies_within_the_radius():
    dice = random.Random(3)
    base = [dice.getrandbits(64) for _ in range(20)]
    values = sorted({b ^ (1 << dice.randrange(64)) ^ (dice.randrange(2) << dice.randrange(64)) for b in base for _ in range(12)})
    tree = simhash.BKTree(values[0])
    for v in values[1:]:
        tree.add(v)
    for v in values:
        assert sorted(tree.within(v, 2)) == [o for o in values if (o ^ v).bit_count() <= 2]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(1, 1), (None, 3), (60, 7), (59, 8)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 61)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rule_statistics_match_a_plain_count(spark):
    texts = [*ODD_TEXTS, "a b c d e f g h i\nx\na b c d e f g h j\nx \nx", "# * $ ü\n\n#", "u v w x y z 1 2 " * 2]
    for text, r in zip(texts, sorted(text_rules.rule_statistics(rows(spark, texts)).collect(), key=lambda r: r["doc_id"])):
        text = text or ""
        words = [w for w in text.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = {w: windows.count(w) for w in set(windows)}
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        assert tuple(r)[1:6] == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)
        )


def test_forest_rejects_odd_texts_only(spark):
    texts = sentences(400, words=80) + [t.upper().replace(" ", "$$ ") for t in sentences(12, 5, 80)]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 400, 2)], "doc_id long, label int")
    got = text_rules.judge_rules(rows(spark, texts), labels).where("NOT base_failed").collect()
    clean = [r["kept"] for r in got if r["doc_id"] < 400]
    assert sum(clean) >= 0.97 * len(clean)
    assert not any(r["kept"] for r in got if r["doc_id"] >= 400)
    none = spark.createDataFrame([], "doc_id long, label int")
    assert text_rules.judge_rules(rows(spark, ODD_TEXTS), none).count() == len(ODD_TEXTS)
    assert text_rules.judge_rules(rows(spark, ODD_TEXTS).limit(0), none).count() == 0


@pytest.mark.parametrize("block_bytes", [32_000_000, 300])
def test_benchmark_hits_match_a_plain_search(spark, block_bytes):
    items = [*sentences(12, 9, 30), "Short item", "Short item", "", None, "of of of of of of of of of of of"]
    docs = ODD_TEXTS + [f"intro {a} middle {b}!" for a, b in zip(items[:12], reversed(items[:12]))]
    docs += ["it is a SHORT, item.", "of " * 40, items[0][: len(items[0]) // 2]]
    bench = spark.createDataFrame([(i if i != 3 else None, t) for i, t in enumerate(items)], "item_id long, text string")
    frame = rows(spark, docs)
    got = frame.select("doc_id", decontamination.benchmark_hits(frame, bench, 10, block_bytes).alias("x")).collect()
    for r in got:
        words = decontamination.words_of((docs[r["doc_id"]] or "").encode())
        hits, found = set(), set()
        for i, item in enumerate(items):
            known = decontamination.words_of((item or "").encode())
            for part in {tuple(known[k : k + 10]) for k in range(max(1, len(known) - 9))} if known else ():
                for at in range(len(words) - len(part) + 1):
                    if tuple(words[at : at + len(part)]) == part:
                        hits |= set(range(at, at + len(part)))
                        found.add(i)
        assert (r["x"]["n_words"], sorted(r["x"]["hits"]), sorted(r["x"]["items"])) == (len(words), sorted(hits), sorted(found - {3}))


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    dice = random.Random(2)
    sizes = [(i % 700, dice.randrange(16, 400)) for i in range(2_000)] + [(5, 100)] * 1_000
    got = sharding.shard_by_bytes(spark.createDataFrame(sizes, "doc_id long, size long"), "size", shards=8).collect()
    assert sorted((r["doc_id"], r["size"]) for r in got) == sorted(sizes)
    total = [sum(r["size"] for r in got if r["shard"] == s) for s in range(8)]
    assert max(total) - min(total) <= 2 * 400 + 2 * 0.001 * sum(total) / 8
    for s in range(8):
        slots = sorted(r["slot"] for r in got if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_bytes(spark.createDataFrame([], "doc_id long, size long"), "size").count() == 0


def test_archives_read_back_exactly(spark):
    pages = [(i, f"http://a.example/{i}", t) for i, t in enumerate(ODD_TEXTS)] + [(90, None, "a\r\n\r\nWARC/1.1\r\n\r\n"), (91, "u v\r\nX: y", "ü" * 9_000)]
    path = tempfile.mkdtemp() + "/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    index = warc.index_archives(spark, path)
    assert index.count() == len(pages)
    got = {r["page_id"]: r for r in warc.read_records(index).collect()}
    first = {}
    for i, _, text in pages:
        first.setdefault(text or "", i)
    for i, _, text in pages:
        payload, original = (text or "").encode(), first[text or ""]
        assert got[i]["payload_bytes"] == len(payload) and got[i]["payload_digest"] == warc.digest_of(payload)
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("response", None) if i == original else ("revisit", original))
        assert got[i]["payload"] == (payload if i == original else None)
    some = index.where("url LIKE '%/3' OR url LIKE '%/5'")
    assert {r["page_id"] for r in warc.read_records(some).collect()} == {3, 5}


def test_a_page_stored_twice_keeps_both_payloads(spark):
    """One id with a payload of its own and one that repeats an earlier page; ids may be negative."""
    pages = [(-4, None, "common"), (3, None, "common"), (3, None, "its own"), (3, None, "common")]
    path = tempfile.mkdtemp() + "/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = warc.read_records(warc.index_archives(spark, path)).select("page_id", "record_type", "refers_to", "payload").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(-4, "response", None, b"common"), (3, "revisit", -4, None), (3, "revisit", -4, None), (3, "response", None, b"its own")], key=str
    )


def library_ids(texts, end):
    tokenizer = Tokenizer.from_str(queries.vocabulary())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def test_encoder_equals_the_library(spark):
    dice = random.Random(4)
    letters = "ab Z'st\n\t\r\x0b\x1c\x85\xa0\xad½ßÀéµªİΣσςａ１٣漢字́̈<|>end…—_-% \U0001f600"
    texts = ["".join(dice.choice(letters) for _ in range(30)) for _ in range(3_000)]
    encode = token_ids.TextEncoder(queries.vocabulary()).encode
    for text, ids in zip(texts, library_ids(texts, 1)):
        assert encode(text) == np.array(ids[:-1], "<u4").tobytes(), ascii(text)


def test_token_files_read_back(spark):
    texts, path = ODD_TEXTS + sentences(50), tempfile.mkdtemp() + "/tokens"
    token_ids.write_token_files(rows(spark, texts), queries.vocabulary(), path, end_id=1)
    got = token_ids.token_file_index(spark.read.orc(path)).orderBy("doc_id").collect()
    start = 0
    for i, ids in enumerate(library_ids(texts, 1)):
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_islands_beat_plain_best_fit_and_crossover_keeps_every_piece():
    plain_bins = evolved_bins = 0
    for seed in range(12):
        dice = random.Random(seed)
        lengths = [dice.randint(15, 60) for _ in range(300)]
        longest_first = sorted(range(300), key=lambda i: -lengths[i])
        plain = packing.best_fit([], longest_first, lengths, 100)
        islands = [packing.evolve([], lengths, 100, 3, 4, island) for island in range(3)]
        best = packing.evolve(islands, lengths, 100, 3, 4, 3)
        child = packing.crossover(plain, islands[1], lengths, 100, dice)
        for bins in (best, child):
            assert sorted(i for b in bins for i in b) == list(range(300))
            assert max(sum(lengths[i] for i in b) for b in bins) <= 100
        assert len(best) <= len(plain)
        plain_bins, evolved_bins = plain_bins + len(plain), evolved_bins + len(best)
    assert evolved_bins < plain_bins


def test_packing_reaches_the_least_number_of_sequences(spark):
    """Made-up texts of 15 to 60 ids, which plain best fit packs into more sequences than needed."""
    dice = random.Random(29)
    lengths = [dice.randint(15, 60) for _ in range(300)]
    texts = [" ".join(["the"] * (n - 1)) for n in lengths]
    packed = packing.pack_sequences(rows(spark, texts), queries.vocabulary(), capacity=100, end_id=0)
    assert packed.select("sequence_id").distinct().count() == -(-sum(lengths) // 100)


def test_packing_is_whole_and_tight(spark):
    texts = ODD_TEXTS + sentences(300, 6, 60)
    packed = packing.pack_sequences(rows(spark, texts), queries.vocabulary(), capacity=128, end_id=0, block_pieces=200).collect()
    ids = library_ids(texts, 0)
    pieces = sorted((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in packed)
    assert pieces == [
        (i, k, at, len(x[at : at + 128]), zlib.crc32(np.array(x[at : at + 128], "<u4").tobytes()))
        for i, x in enumerate(ids)
        for k, at in enumerate(range(0, len(x), 128))
    ]
    bins = {}
    for r in sorted(packed, key=lambda r: r["offset"]):
        assert r["offset"] == bins.get(r["sequence_id"], 0)
        bins[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(bins.values()) <= 128
    assert len(bins) <= 1.02 * sum(map(len, ids)) / 128 + 5


def test_slices_of_weights_are_averaged_by_what_was_learnt():
    def version(weights, squares):
        table = np.repeat(np.array(weights, np.float16)[:, None], language_model.GROUP, axis=1)
        columns = [pa.array([8]), pa.array([table.tobytes()]), pa.array([np.array(squares, np.float32).tobytes()])]
        return pa.RecordBatch.from_arrays(columns, names=["at", "weights", "squares"])

    (mean,) = language_model.mean_slice(iter([version([1, 5, 2], [1, 0, 0]), version([4, 3, 2], [3, 2, 0])]))
    got = np.frombuffer(mean["weights"][0].as_buffer(), np.float16).reshape(-1, language_model.GROUP)
    assert mean["at"].to_pylist() == [8] and got[:2, 0].tolist() == [3.25, 3] and np.isnan(got[2]).all()


def test_language_model_is_a_distribution_and_beats_word_counts(spark):
    dice = random.Random(8)
    texts = [" ".join(dice.choice(("an en ir", "bos cos dot")[i % 2].split()) for _ in range(40)) for i in range(400)] + ODD_TEXTS
    frame = rows(spark, texts)
    got = language_model.score_documents(frame, frame.where("doc_id % 10 != 0"), head_words=4).orderBy("doc_id").collect()
    counts = {}
    for i, t in enumerate(texts):
        for w in language_model.tokens_of((t or "").encode()) if i % 10 else ():
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        words = language_model.tokens_of((t or "").encode())
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        assert tuple(got[i])[:4] == (i, len(words), sum(w in counts for w in words), n)
        assert got[i]["base_score"] == pytest.approx(base, rel=1e-9)
        assert got[i]["score"] < 0
    held = [r for r in got[:400] if r["doc_id"] % 10 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + len(held)
    counts = {b"w%d" % i: 1 + i % 9 for i in range(700)}
    vocabulary = language_model.Vocabulary(counts, np.full(language_model.CLASSES, 500.0))
    model = language_model.WordModel.from_counts(vocabulary, 12)
    model.weights[:4096] = np.random.default_rng(0).normal(size=(4096, language_model.GROUP))
    symbols = np.arange(language_model.CLASSES + len(counts))
    context = np.full((4, len(symbols)), 12345, np.uint32)
    assert (10 ** model.log10_chances(context, symbols)).sum() == pytest.approx(1, rel=1e-5)


def test_context_tells_words_of_one_class_apart(spark):
    """Words with the same ending, each told by the word before it."""
    dice = random.Random(5)
    texts = [" ".join(dice.choice(("red baker", "old miner", "shy tiger", "big river")) for _ in range(40)) for _ in range(400)]
    frame = rows(spark, texts)
    held = language_model.score_documents(frame, frame.where("doc_id % 10 != 0")).where("doc_id % 10 = 0").collect()
    # Known classes alone leave one of four words open each time: log10(4) a word, or more.
    assert sum(r["score"] for r in held) > -np.log10(4) * sum(r["n_tokens"] - 1 for r in held)


@pytest.mark.parametrize(("query", "column", "floor"), [("document_quality", "quality", 0.97), ("document_toxicity", "toxic", 0.93)])
def test_classifiers_on_held_out_labels(spark, query, column, floor):
    """Balanced accuracy on labels the model never saw."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = getattr(queries, query)(spark, folder).where("held_out").join(queries.table(spark, folder, "labels"), "doc_id")
    shares = got.groupBy(column).agg({"predicted": "avg"}).collect()
    rate = {r[0]: r[1] for r in shares if r[0] is not None}
    assert (rate[1] + 1 - rate[0]) / 2 >= floor, rate


def test_queries_answer_for_every_row_of_odd_and_empty_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    empty = tempfile.mkdtemp()
    for name in ("documents", "labels", "benchmark", "pages"):
        queries.table(spark, odd, name).limit(0).write.parquet(f"{empty}/{name}.parquet")
    for query in (
        queries.near_duplicate_documents, queries.document_quality, queries.document_toxicity, queries.document_rules,
        queries.benchmark_overlap, queries.document_shards, queries.archived_pages, queries.packed_documents,
        queries.document_likelihoods, queries.document_tokens,
    ):
        assert query(spark, empty).count() == 0, query.__name__


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = queries.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        docs = corpus_pipeline.staged(kept, "test")
    left = corpus_pipeline.pack(spark, docs, folder).select("doc_id").distinct().count()
    assert left == docs.count() > 500
    assert hashlib.sha256(b"").hexdigest() in {r[0] for r in queries.benchmark_overlap(spark, folder).select("items_sha256").collect()}


def test_one_row_of_each_group_of_copies_stays(spark):
    """Also when ids are null or repeated."""
    import corpus_pipeline

    one, two, three, four = sentences(4, 21, 60)
    texts = [(1, one), (1, one), (None, two), (None, two), (5, three), (7, three), (7, four)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (None, two), (5, three), (7, four)], key=str)


@pytest.mark.parametrize("most", [1_000_000, 1])
def test_rows_are_left_out_by_file_and_place(spark, most):
    table = staging.staged(spark.range(40).selectExpr("id", "'own' AS file", "id AS place").repartition(4), "numbers")
    table, file, place = staging.row_places(table)
    dropped = staging.staged(table.where("id % 3 = 0").select(file.alias("file"), place.alias("place")), "dropped")
    kept = staging.without_rows(table, dropped, most)
    assert kept.columns == ["id", "file", "place"]
    assert sorted(r["id"] for r in kept.collect()) == [i for i in range(40) if i % 3]
    assert staging.without_rows(table, dropped.limit(0), most).count() == 40


def test_classifier_learns_from_positives_alone(spark):
    """No text is labelled 0, and a third of the texts without a label are positive."""
    texts = [t + (" vile slur" if i % 3 == 0 else " kind word") for i, t in enumerate(sentences(1_500, 31))]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 1_500, 6)], "doc_id long, label int")
    frame = rows(spark, texts)
    model = toxicity.fit_toxicity(frame, labels)
    got = frame.select("doc_id", toxicity.toxicity_score(frame["text"], model).alias("score")).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in got)


def test_features_are_numbered_without_an_object_for_each():
    features, names = pa.array([[b"x"], [b"a", b"b", b"zz"], [], [b"b"]] * 20_000, pa.list_(pa.binary())), pa.array([b"b", b"a"])
    tracemalloc.start()
    found = pu_learning.numbered(features.slice(1), names)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == [[1, 0], [], [0], []] * 19_999 + [[1, 0], [], [0]]
    assert peak < 4_000_000
