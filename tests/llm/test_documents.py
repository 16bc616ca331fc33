"""Deduplication, quality, mixing, scoring and encoding on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from stockfeed.llm.exact_dedup import exact_duplicates, grace_groups
from stockfeed.llm.language_model import row_sums, score_texts
from stockfeed.llm.mixing import mix_sources, mixed_documents, permuted, words_taken
from stockfeed.llm.near_dedup import near_duplicates
from stockfeed.llm.pieces import Normalizer, OffsetEncoder, encode_documents, fields
from stockfeed.llm.quality import grow_trees, score_quality

SCHEMA = "doc_id long, text string, source string, node string, size string, row string"


def _texts():
    """Random words; exact and near copies, also in a group; and empty, null, short and very long texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgé", k=5)) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(5, 90))) for _ in range(40)]
    base = rng.choices(words, k=120)
    for _ in range(60):  # near copies of one text, some of them only alike to others of the group
        copy = list(base)
        for at in rng.sample(range(120), rng.randint(0, 4)):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [texts[0].upper(), texts[0], texts[1] + " more", None, "", " \n\t ", "one", "ONE", "one two", " ".join(rng.choices(words, k=30_000))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "y", "z") for i, t in enumerate(_texts())]
    rows += [rows[3], rows[3]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, nothing):
    rows, groups = docs.collect(), {}
    for r in rows:
        groups.setdefault((r.text or "").encode().lower(), []).append(r.doc_id)
    want = sorted((r, max(ids), len(ids), r == max(ids), hashlib.sha256(t).hexdigest()) for t, ids in groups.items() for r in ids)
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == want
    assert sorted(map(tuple, exact_duplicates(docs, table_bytes=2000).collect())) == want
    assert exact_duplicates(nothing).collect() == []


def test_grace_groups_spill_and_recurse():
    contents = [str(i % 500).encode() * 20 for i in range(5000)]
    records = [[hashlib.sha256(c).digest(), c, i, 1] for i, c in enumerate(contents)]
    found = {r[1]: (r[2], r[3]) for r in grace_groups(records, table_bytes=3000)}
    assert found == {c: (4500 + int(i), 10) for i, c in enumerate(contents[:500])}


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, nothing):
    rows = {r.doc_id: _shingles(r.text) for r in docs.collect()}
    root = {i: i for i in rows}
    for a in sorted(rows):
        for b in sorted(rows):
            if a < b and rows[a] and 100 * len(rows[a] & rows[b]) >= 75 * len(rows[a] | rows[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    want = {i: (len(s), root[i], root[i] == i) for i, s in rows.items()}
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r[0]: tuple(r[1:]) for r in found} == want
    assert Counter(root.values()).most_common(1)[0][1] > 30
    assert near_duplicates(nothing).collect() == []


def test_quality_learns_and_scores_every_text(spark, docs, nothing):
    rng = random.Random(2)
    good = [(i, " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(50)) + ".") for i in range(300)]
    bad = [(i, " ".join(["BUY!!", "now"] * 20)) for i in range(300, 400)]
    texts = spark.createDataFrame(good + bad + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(400)] + [(5, None), (6, 1)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in score_quality(texts, labels, F.col("doc_id") % 2 == 0).collect()}
    assert len(found) == 402 and all(0 <= x <= 1 for x in found.values())
    assert np.mean([(found[i] >= 0.5) == (i < 300) for i in range(1, 400, 2)]) > 0.98
    assert {r.score for r in score_quality(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}
    assert score_quality(nothing, labels, F.lit(True)).collect() == []


def test_trees_split_where_labels_change():
    rows = np.column_stack([np.arange(1000), np.zeros(1000)]).astype(np.float32)
    labels = (rows[:, 0] >= 400).astype(float)
    assert (((grow_trees(rows, labels).scores(rows) >= 0.5) == labels).mean()) > 0.97


def test_permutation_reaches_every_index_once(spark):
    for size in (1, 2, 97, 1000):
        found = spark.range(size).select(permuted(F.col("id"), F.lit(size).cast("long"), 1, size)).collect()
        assert sorted(r[0] for r in found) == list(range(size))


def test_mix_meets_its_targets(docs, nothing):
    found = words_taken(*mix_sources(docs, block_words=8)).collect()
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = dict(zip(order, (3, 1, 2, 3), strict=True))
    open_, targets, left = set(order), {}, 1.5 * sum(sizes.values())
    while True:  # share by weight, fix what is above its limit, and share the rest anew
        total = sum(weights[s] for s in open_)
        above = {s for s in open_ if left * weights[s] / total > 2 * sizes[s]}
        if not above:
            targets |= {s: left * weights[s] / total for s in open_}
            break
        targets |= {s: 2 * sizes[s] for s in above}
        left -= sum(2 * sizes[s] for s in above)
        open_ -= above
    taken = Counter()
    for r in found:
        taken[r.source] += r.taken
        assert r.taken <= 2 * r.size and r.source_size == sizes[r.source]
        assert math.isclose(r.target, targets[r.source], rel_tol=1e-9)
    assert len(found) == docs.count()
    assert taken == {s: math.floor(t + 1e-6) for s, t in targets.items()}
    assert words_taken(*mix_sources(nothing)).collect() == []


def test_mixed_documents_hold_the_words_taken(docs, nothing):
    mixed, given = mixed_documents(docs, block_words=8).collect(), {r.doc_id: r for r in docs.collect()}
    total = sum(r.taken for r in words_taken(*mix_sources(docs, block_words=8)).collect())
    assert sum(len(r.text.split()) for r in mixed) == total
    for r in mixed:
        whole = given[r.doc_id]
        assert r[2:] == whole[2:] and r.text in whole.text
    assert mixed_documents(nothing).collect() == []
    assert mixed_documents(nothing).columns == docs.columns


def test_text_scores(spark, docs, nothing):
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    many = Counter(w for r in docs.collect() if r.doc_id % 5 for w in tokens[r.doc_id])
    total = sum(many.values())
    for i, words in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in many for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((many[w] + 1) / (total + len(many) + 1)) for w in words), abs_tol=1e-6)
        assert r.score < 0
    assert score_texts(nothing, F.lit(True)).collect() == []
    assert len(score_texts(docs, F.lit(False)).collect()) == docs.count()


def test_context_improves_held_out_scores(spark):
    rng = random.Random(1)
    speech = [["le", "la", "des", "maison", "grande"], ["the", "of", "and", "house", "large"]]
    texts = [(i, " ".join(rng.choices(speech[i % 2], k=60))) for i in range(600)]
    scored = score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 4 != 0).filter("doc_id % 4 = 0")
    base, score = scored.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.85 * base


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_encoding_equals_the_library(docs, nothing, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = encode_documents(docs, model_path).collect()
    assert len(found) == docs.count()
    for r in found:
        assert r.ids == library.encode(texts[r.doc_id]) and r.decoded == library.decode(r.ids)
        assert r.starts[1:] == r.ends[:-1] and (r.ends or [0])[-1] == r.n_bytes
    assert encode_documents(nothing, model_path).collect() == []


def test_pieces_lie_where_they_came_from(model_path):
    with open(model_path, "rb") as file:
        encoder = OffsetEncoder(file.read())
    text = "  Grüße, Welt\n\U0001f600 ▁x"
    ids, starts, ends = encoder.encode(text)
    for i, start, end in zip(ids.tolist(), starts, ends, strict=True):
        piece = encoder.library.id_to_piece(i)
        source = text.encode()[start:end].decode(errors="ignore")
        assert encoder.library.is_byte(i) or piece.replace("▁", " ").strip() == source.replace("▁", " ").strip()


@pytest.mark.parametrize("trim", [True, False])
def test_character_map_agrees_with_the_library(trim):
    texts = ["  ＡＢＣ　ｶﾞ ① é \t x  ", "½ ▁a ▁ ", "", " ", "ﬁne\r\nÅ", "plain"]
    for rule in ("nmt_nfkc", "nfkc", "identity"):
        library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=trim)
        own = Normalizer(next(value for tag, value, _ in fields(library.serialized_model_proto()) if tag == 3))
        assert [own.normalize(t.encode())[0].decode() for t in texts] == [library.Normalize(t) for t in texts]


def test_gradients_are_summed_per_row_of_weights():
    rng = np.random.default_rng(3)
    for tokens, many in ((1, 5), (60, 3), (500, 40_000), (500, 90)):
        rows = rng.integers(0, min(many, 1 << 15), (tokens, 4))
        slope = rng.random((tokens, 6), dtype=np.float32)
        expected = np.zeros((1 << 15, 6))
        for token, used in enumerate(rows):
            for row in used:
                expected[row] += slope[token]
        changed, total = row_sums(slope, rows)
        assert changed.tolist() == np.unique(rows).tolist()
        np.testing.assert_allclose(total, expected[changed], rtol=1e-4)
