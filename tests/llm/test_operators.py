"""Operators on whole tables against brute force, and on odd rows."""

import hashlib
import math
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwatch.llm import fingerprints, fixity, lattice_model, line_dedup, ngram_join, packing, queries, quality_model, top_k
from tickwatch.llm.components import connected_components
from tickwatch.llm.ngram_join import similar_documents
from tickwatch.llm.source_mix import mix_sources
from tickwatch.llm.token_lengths import length_histogram
from tickwatch.llm.words import hash_words

from ..helpers import shuffled
from .conftest import ODD, words


def collected(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def test_word_hashes_follow_the_words():
    texts = [text for _, text, _ in ODD] + ["b" * 300_000 + " tail", "B" * 300_000 + "\ttail"]
    hashes, ranges = hash_words(pa.array(texts, pa.string()))
    seen = {}
    for text, low, high in zip(texts, ranges, ranges[1:]):
        assert high - low == len(words(text))
        for word, number in zip(words(text), hashes[low:high].tolist()):
            assert seen.setdefault(word, number) == number
    assert len(set(seen.values())) == len(seen)


# --- fixity ---

def test_audit_finds_each_damaged_record(spark):
    records = [(a, r, i * 700, f"record {i} of {a}") for a in "xy" for r in "123" for i in range(3000)]
    changed = {("x", "2", 700 * 1234): "damaged", ("y", "1", 0): None}
    records = [(a, r, o, changed.get((a, r, o), text)) for a, r, o, text in records if (a, r, o) != ("y", "3", 1400)]
    records += [("y", "2", 5, "not in the others"), (None, "1", 0, "x"), ("x", None, 0, "x")]
    df = spark.createDataFrame(records, "archive string, replica string, offset long, content string")
    assert sorted(collected(fixity.audit_replicas(df), "archive", "replica", "offset", "state")) == [
        ("x", "2", 863800, "corrupt"), ("y", "1", 0, "corrupt"), ("y", "2", 5, "extra"), ("y", "3", 1400, "missing")]
    assert fixity.audit_replicas(df.filter("archive = 'x' and replica = '1'")).count() == 0
    assert fixity.audit_replicas(df.limit(0)).count() == 0


def test_audit_matches_a_comparison_of_all_records(spark):
    """Archives with replicas of their own, some of them damaged, against plain Python."""
    random = np.random.default_rng(8)
    names = {"x": "ab", "y": "cde", "z": "abcd", "whole": "cd"}
    records = {(a, r, 300 * i): f"record {i} of {a}" for a, replicas in names.items() for r in replicas for i in range(400)}
    for key in [k for k in records if k[0] != "whole" and random.random() < 0.01]:
        if random.random() < 0.4:
            del records[key]
        else:
            records[key] = f"damaged {random.integers(2)}"
    expected = []
    for archive, offset in {(a, o) for a, _, o in records}:
        held = {r: records.get((archive, r, offset)) for r in names[archive]}
        (most, votes), = Counter(held.values()).most_common(1)
        if votes == len(held):
            continue
        for replica, content in held.items():
            if 2 * votes <= len(held):
                expected.append((archive, replica, offset, "disputed"))
            elif content != most:
                expected.append((archive, replica, offset, "missing" if content is None else "extra" if most is None else "corrupt"))
    df = spark.createDataFrame([(*key, content) for key, content in records.items()], "archive string, replica string, offset long, content string")
    found = collected(fixity.audit_replicas(df), "archive", "replica", "offset", "state")
    assert len(expected) > 20 and sorted(found) == sorted(expected)


# --- line dedup ---

PASSAGE = "\n".join(" ".join(f"word{i}x{j}" for j in range(15)) for i in range(4))


def test_repeated_passage_goes_from_later_documents(spark):
    rows = [(1, f"start one\n{PASSAGE}\nend one"), (2, PASSAGE), (3, f"new words\n\n{PASSAGE}\nmore"), (3, None), (None, PASSAGE),
            (4, "word0x0 short\nend one"), (5, "end one"), (5, "end one")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("places", F.lit("own")).withColumn("first", F.lit(1))
    out = line_dedup.dedup_lines(df)
    assert out.columns == [*df.columns, "deleted_lines"]
    assert sorted(collected(out, "doc_id", "text", "deleted_lines"), key=str) == sorted([
        (1, rows[0][1], 0), (2, "", 4), (3, "new words\n\nmore", 4), (3, None, 0), (None, PASSAGE, 0),
        (4, rows[5][1], 0), (5, "end one", 0), (5, "end one", 0)], key=str)
    assert line_dedup.dedup_lines(df.limit(0)).count() == 0


def test_passage_goes_whose_lines_began_in_different_documents(spark):
    one, two, end = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 30), ("b", 30), ("c", 5)))
    texts = [f"{one}\nx", f"{two}\ny", f"{one}\n{two}\nz", f"{one}\n{two}\n{end}", f"w\n{one}\n{two}\n{end}\nv"]
    out = line_dedup.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [text for _, text in sorted(collected(out, "doc_id", "text"))] == [*texts[:3], end, "w\nv"]


def test_patience_aligns_in_order():
    assert line_dedup.patience([1, 2, 3, 4, 5], [9, 2, 3, 8, 5]) == [(1, 1), (2, 2), (4, 4)]
    assert line_dedup.patience([1, 1, 1], [1, 1]) == [(0, 0), (1, 1)]
    matches = line_dedup.patience([1, 2, 3, 4], [3, 4, 1, 2])
    assert matches in ([(0, 2), (1, 3)], [(2, 0), (3, 1)])


def test_blocks_that_repeat_or_change_places_are_found():
    def blocks(left, right, least=20):
        return line_dedup.shared_blocks(left, right, [10 * (line > 0) for line in right], least)

    assert blocks([1, 7, 8, 2, 7, 8, 3], [4, 7, 8, 5]) == [1, 2]
    assert blocks([1, 7, 8, 2], [7, 8, 3, 7, 8, 4]) == [0, 1, 3, 4]
    assert blocks([1, 2, 3, 4], [3, 4, 1, 2]) == [0, 1, 2, 3]
    random = np.random.default_rng(2)
    for _ in range(300):
        left, right = (random.integers(0, 6, 14).tolist() for _ in range(2))
        spans = [(i, j) for i in range(14) for j in range(i + 1, 15) if sum(line > 0 for line in right[i:j]) >= 3]
        held = {k for i, j in spans if any(left[n:n + j - i] == right[i:j] for n in range(14)) for k in range(i, j) if right[k]}
        assert {i for i in blocks(left, right, 30) if right[i]} == held


def test_first_holder_keeps_every_line(spark, root, documents):
    out = dict(collected(queries.deduplicated_lines(spark, root), "doc_id", "text"))
    left = {line for text in out.values() for line in (text or "").split("\n")}
    assert {line for text in documents.text for line in (text or "").split("\n") if line.split()} <= left
    long = Counter(line for text in out.values() for line in set((text or "").split("\n")) if len(line.split()) > 50)
    assert max(long.values()) == 1


# --- lattice likelihood ---

def test_likelihoods_match_word_counts(spark, root, documents):
    rows = {row.doc_id: row for row in queries.text_likelihoods(spark, root).collect()}
    train = [crc32(str(i).encode()) % 7 != 2 for i in documents.doc_id]
    counts = Counter(word for text, use in zip(documents.text, train) if use for word in [*words(text), "end"])
    total, base = counts.total(), math.log10(counts.total() + len(counts) + 1)
    assert len(rows) == len(documents)
    for doc, text, use in zip(documents.doc_id, documents.text, train):
        tokens, row = [*words(text), "end"], rows[doc]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (not use, len(tokens), sum(t in counts for t in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10(counts[t] + 1) - base for t in tokens))
        assert row.score < 0


def test_lattice_adds_up_all_segmentations():
    half, quarter = math.log(0.5), math.log(0.25)
    model = lattice_model.Lattice({b" ": quarter, b"a": half, b"b": quarter, b" a": quarter, b"ab": half}, 0.0, 0.5, 0.5, 0, 0)
    # " |a|b", " a|b" and " |ab"
    assert model.spelled(b"ab") == pytest.approx(math.log(0.25 * 0.5 * 0.25 + 0.25 * 0.25 + 0.25 * 0.5))


def test_likelihoods_of_odd_rows(spark, odd_docs, no_docs):
    import os

    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for train in (F.lit(True), F.lit(False), F.lit(None).cast("boolean")):
        rows = lattice_model.score_texts(odd_docs.withColumn("train", train), pieces).collect()
        assert len(rows) == len(ODD) and all(math.isfinite(row.score) and row.score < 0 for row in rows)
    assert lattice_model.score_texts(no_docs.withColumn("train", F.lit(True)), pieces).count() == 0


# --- top k ---

def test_top_k_matches_all_products(spark):
    random = np.random.default_rng(4)
    vectors = random.integers(-9, 9, (900, 12))
    vectors[100:400] = vectors[100]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [(5000, None), (5001, [1, None]), (None, [1] * 12), (5002, [2**60] * 2), (5003, [2**60] * 2), (5004, [])]
    df = spark.createDataFrame(rows, "id long, vector array<bigint>")
    found = collected(top_k.exact_top_k(df.filter("id % 20 = 0 or id > 5000"), df, 20).orderBy("query_id", "rank"), "query_id", "rank", "id", "score")
    expected = []
    for i in range(0, 900, 20):
        scores = vectors @ vectors[i]
        best = [j for j in np.argsort(-scores, kind="stable").tolist() if j != i][:20]
        expected += [(i, n + 1, j, int(scores[j])) for n, j in enumerate(best)]
    assert found[:-2] == expected
    assert found[-2:] == [(5002, 1, 5003, 2**63 - 1), (5003, 1, 5002, 2**63 - 1)]
    assert top_k.exact_top_k(df.limit(0), df, 3).count() == top_k.exact_top_k(df, df.limit(0), 3).count() == 0


# --- token lengths and packing ---

@pytest.fixture(scope="module")
def tokenizer():
    import os

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_histogram_answers_every_limit(odd_docs, no_docs, tokenizer):
    lengths = [len(tokenizer.encode(text or "", add_special_tokens=False).ids) for _, text, _ in ODD]
    rows = {row.limit_tokens: row for row in length_histogram(odd_docs).collect()}
    assert set(rows) == set(lengths)
    for limit, row in rows.items():
        assert row.documents == lengths.count(limit) and row.longer == sum(n > limit for n in lengths)
        assert row.kept_tokens == sum(min(n, limit) for n in lengths) and row.total_tokens == sum(lengths)
        assert row.quantile == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert length_histogram(no_docs).count() == 0


def test_packed_pieces_hold_every_token_once(odd_docs, no_docs, tokenizer):
    rows = packing.pack_documents(odd_docs.filter("doc_id != 7"), 64).collect()
    for doc, text, _ in ODD:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((row.start, row.length, bytes(row.ids)) for row in rows if row.doc_id == doc)
        assert doc == 7 or b"".join(piece for *_, piece in pieces) == np.array(ids, "<u4").tobytes()
        assert all(start + length == after for (start, length, _), (after, *_) in zip(pieces, pieces[1:]))
    sequences = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) == 64
    assert packing.pack_documents(no_docs).count() == 0


def test_curve_visits_neighbours():
    side = np.arange(8)
    points = np.array(np.meshgrid(side, side, side)).reshape(3, -1).T
    keys = packing.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


# --- quality ---

def test_classifier_on_held_out_labels(spark, root, odd_docs, no_docs):
    larger = root.replace("sf0.001", "sf0.01")
    labels = dict(collected(spark.read.parquet(f"{larger}/labels.parquet"), "doc_id", "quality"))
    rows = [row for row in queries.quality_scores(spark, larger).collect() if row.held_out and row.doc_id in labels]
    assert len(rows) > 50 and sum(row.predicted == labels[row.doc_id] for row in rows) / len(rows) > 0.95
    model = quality_model.train_quality(odd_docs, spark.createDataFrame([(1, 1), (4, 0), (None, 1), (9, None), (6, 5)], "doc_id long, label int"))
    scores = quality_model.score_quality(odd_docs, model, keep=odd_docs.columns, into="own_score").collect()
    assert len(scores) == len(ODD) and all(0 <= row.own_score <= 1 for row in scores)
    assert quality_model.score_quality(no_docs, model).count() == 0
    empty = quality_model.train_quality(no_docs, spark.createDataFrame([], "doc_id long, label int"))
    assert quality_model.score_quality(odd_docs, empty).count() == len(ODD)


def test_pairs_in_linear_time_equal_all_pairs():
    random = np.random.default_rng(6)
    size = quality_model.BUCKETS + 2
    model = quality_model.FactorisationMachine(0.3, random.normal(size=size), random.normal(size=(size, quality_model.FACTORS)), np.zeros(2), np.ones(2))
    buckets, dense = np.array([3, 70, 900]), np.array([[0.5, -1.0]])
    values, where = np.array([3**-0.5] * 3 + [0.5, -1.0]), [3, 70, 900, size - 2, size - 1]
    pairs = sum(values[i] * values[j] * model.vectors[where[i]] @ model.vectors[where[j]] for i in range(5) for j in range(i))
    assert model.margins(buckets, np.array([0, 3]), dense)[0] == pytest.approx(0.3 + values @ model.weights[where] + pairs, rel=1e-4)


# --- n-gram join ---

def brute_components(docs, size, share):
    sets = {}
    for doc, text in docs:
        own = words(text)
        sets[doc] = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if len(own) >= size else {tuple(own)} if own else set()
    least = {doc: doc for doc in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {doc: (len(grams), least[doc]) for doc, grams in sets.items()}


def test_components_match_all_pairs(spark, odd_docs, no_docs):
    random = np.random.default_rng(8)
    base = [f"w{i}" for i in random.integers(0, 60, 200)]
    docs = [(i, text) for i, text, _ in ODD[:-5]]
    for i in range(100, 180):  # made-up near copies of one text
        own = list(base)
        for at in random.integers(0, 200, i % 5):
            own[at] = f"new{i}"
        docs.append((i, " ".join(own[: 200 - i % 9])))
    for size, percent in ((3, 90), (5, 80)):
        out = similar_documents(spark.createDataFrame(docs, "doc_id long, text string"), size, percent)
        assert {i: (n, c) for i, n, c in collected(out, "doc_id", "n_shingles", "component_id")} == brute_components(docs, size, percent)
    assert similar_documents(odd_docs).count() == len(ODD)
    assert similar_documents(no_docs).count() == 0


def test_texts_that_share_a_passage_do_not_meet(spark):
    # Made-up texts: a sixth of each is a passage that all share, and some are that passage alone, cut to very different lengths.
    shared = [f"common{i}" for i in range(60)]
    docs = [(i, " ".join(shared + [f"own{i}x{j}" for j in range(300)])) for i in range(40)]
    docs += [(100 + n, " ".join(shared[:n])) for n in (15, 30, 59, 60)]
    for size, percent in ((3, 90), (5, 80)):
        df = spark.createDataFrame(docs, "doc_id long, text string")
        members = ngram_join.clusters(ngram_join.signatures(df, size, percent), percent)
        assert members.count() == 2  # the two almost equal cuts
        out = similar_documents(df, size, percent)
        assert {i: (n, c) for i, n, c in collected(out, "doc_id", "n_shingles", "component_id")} == brute_components(docs, size, percent)


def test_ngrams_are_shuffled_once(spark):
    # Made-up texts without a common word, but for the last two.
    docs = [(i, " ".join(f"own{i}x{j}" for j in range(100))) for i in range(40)]
    docs = spark.createDataFrame(docs + [(40, docs[-1][1] + " more")], "doc_id long, text string")
    signed = ngram_join.signatures(docs, 5, 80)
    grams = signed.selectExpr("sum(size(grams))").first()[0]
    assert shuffled(ngram_join.first_shared_grams(signed, 80), "shuffleRecordsWritten") < 1.5 * grams


def test_every_link_is_counted_once(spark, monkeypatch):
    random = np.random.default_rng(3)
    docs = []
    for i in range(90):  # made-up near copies of one text, some of them equal
        own = [f"w{j}" for j in range(120)]
        for at in random.integers(0, 120, i % 4):
            own[at] = f"new{i}"
        docs.append((i, " ".join(own)))
    docs += [(200, "two equal texts"), (201, "two equal texts"), (202, "alone"), (203, None), (204, ""), (5, docs[5][1])]
    sets = [{tuple(own[i:i + 3]) for i in range(max(1, len(own) - 2))} if (own := words(text)) else set() for _, text in docs]
    expected = sorted((doc, sum(100 * len(a & b) >= 90 * len(a | b) > 0 for b in sets) - (len(a) > 0)) for (doc, _), a in zip(docs, sets))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for rows in (1500, 20):
        monkeypatch.setattr(ngram_join, "BLOCK_ROWS", rows)
        assert sorted(collected(similar_documents(df, 3, 90), "doc_id", "n_links")) == expected


def test_connected_components_of_a_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (100, 95), (7, 7)]
    found = dict(collected(connected_components(spark.createDataFrame(chain, "a long, b long")), "node", "component"))
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


# --- fingerprints ---

def test_fingerprints_tell_edits_from_other_texts(spark, root, documents):
    rows = {row.doc_id: row for row in queries.document_fingerprints(spark, root).collect()}
    texts = list(zip(documents.doc_id, documents.text.fillna("")))[::-1]
    for (doc, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        assert rows[doc].n_chars == len(text) and rows[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    by_text = {}
    for doc, text in texts:
        assert by_text.setdefault(text, rows[doc].fingerprint) == rows[doc].fingerprint
    assert np.mean([row.near_edited for row in rows.values()]) > 0.3 > 0.05 > np.mean([row.near_next for row in rows.values()])


def test_near_copies_of_a_frequent_text_are_alike(spark):
    def text(name, n=60):
        return " ".join(f"{name}{i}" for i in range(n))

    # made-up documents: many copies of one text, many near copies of another, and pairs that share their words
    docs = [text("same")] * 40 + [f"{text('near')} own{i}" for i in range(40)] + [f"{text(f'pair{i // 2}x')} end{i}" for i in range(80)]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    terms, common = fingerprints.lexicon(df, "text", 2, 0.1)
    assert terms.count() == 40 * 60 and len(common.first()[0]) == 60
    edits = spark.createDataFrame([(i, docs[i], docs[i].replace("30", "changed")) for i in (0, 40, 80)], "id long, text string, edited string")
    for row in fingerprints.fingerprints(edits, terms, common, ["text", "edited"]).collect():
        assert len(set(row.text_hashes) & set(row.edited_hashes)) >= 0.5 * len(row.text_hashes) > 1


def test_fingerprints_of_odd_rows(odd_docs, no_docs):
    rows = fingerprints.compare_with_edits(odd_docs).collect()
    assert len(rows) == len(ODD) and all(0 <= row.near_edited <= 1 and row.fingerprint for row in rows)
    assert fingerprints.compare_with_edits(no_docs).count() == 0


# --- source mix ---

def test_mix_meets_targets(spark, no_docs, odd_docs):
    sizes = {"a": 3000, "b": 400, "c": 900, None: 500}
    rows = [(i, source, " ".join(["w"] * (1 + i % 13))) for source, n in sizes.items() for i in range(n)] + [(1, "d", None), (2, "d", "")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("part", F.lit("own"))
    out = mix_sources(df, (3, 1, 2)).select("source", "mix.*").toPandas()
    assert len(out) == len(rows) and (out.copies <= 2).all()
    words_in = out["size"].groupby(out.source.fillna("~")).sum()
    weights, caps, left = {"a": 3, "b": 1, "c": 2, "d": 3, "~": 1}, 2 * words_in, 1.5 * words_in.sum()
    targets = {}
    while weights:
        level = left / sum(weights.values())
        full = [s for s in weights if caps[s] <= level * weights[s]]
        for s in full or list(weights):
            targets[s] = caps[s] if full else level * weights[s]
            left -= targets[s] if full else 0
            del weights[s]
    taken = (out["size"] * out.copies).groupby(out.source.fillna("~")).sum()
    for source, rows_of in out.groupby(out.source.fillna("~")):
        assert rows_of.target.iloc[0] == pytest.approx(targets[source])
        assert taken[source] == pytest.approx(targets[source], rel=0.02, abs=1)
    assert mix_sources(odd_docs, (1,)).count() == len(ODD) and mix_sources(no_docs, (1,)).count() == 0


def test_classifier_takes_any_column_names(spark):
    docs = spark.createDataFrame([(i, f"text {i} " * 5, "own", "own", "own") for i in range(8)], "doc_id long, text string, its_key string, its_label string, scored_text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, label int")
    scored = quality_model.score_quality(docs, quality_model.train_quality(docs, labels), keep=docs.columns, into="kept0")
    assert scored.columns == [*docs.columns, "kept0"] and scored.filter("scored_text = 'own' and kept0 between 0 and 1").count() == 8
