"""The stages of the corpus pipeline on made-up documents that lack an id or repeat one."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def _text(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(50)) + "."


def _written(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def _rows(frame):
    return Counter((r.doc_id, r.text) for r in frame.collect())


def test_quality_goes_by_the_row(spark, scratch_dir):
    shout = " ".join(["BUY!!", "now"] * 20)
    rows = [(i, _text(i) if i < 300 else shout, "s") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(400)], "doc_id long, quality int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    rows += [(None, _text(900), "s"), (None, shout, "s"), (7, shout, "s"), (8, _text(8), "s")]
    found = _rows(corpus_pipeline.keep_good(spark, _written(spark, rows, scratch_dir), scratch_dir))
    assert found[None, _text(900)] == 1 and found[7, _text(7)] == 1 and found[8, _text(8)] == 2
    assert not any(text == shout for _, text in found)


def test_one_of_each_group_of_copies_stays(spark, scratch_dir):
    a, b, c, d = map(_text, range(4))
    rows = [(1, a), (1, a), (5, a.upper()), (5, b), (None, a), (None, c), (None, c), (2, d), (2, d), (3, None), (4, "")]
    docs = _written(spark, [(*r, "s") for r in rows], scratch_dir)
    found = _rows(corpus_pipeline.drop_copies(spark, docs, scratch_dir))
    assert found == Counter([(5, a.upper()), (5, b), (None, c), (2, d), (4, "")])


def test_one_of_each_group_of_near_copies_stays(spark, scratch_dir):
    a, b, c = map(_text, range(3))
    rows = [(None, a), (3, a + " more"), (3, a + " more"), (9, a), (3, b), (None, c), (None, c + " more"), (4, None), (4, "")]
    docs = _written(spark, [(*r, "s") for r in rows], scratch_dir)
    found = corpus_pipeline.drop_near_copies(spark, docs, scratch_dir)
    assert found.columns == docs.columns
    found = _rows(found)
    left = [text for (i, text), many in found.items() for _ in range(many) if i is None]
    assert len(left) == 1 and left[0] in (c, c + " more")
    assert {k: n for k, n in found.items() if k[0] is not None} == {(3, a + " more"): 1, (3, b): 1, (4, None): 1, (4, ""): 1}


CLASHING = ["_path", "_Place", "_file", "_metadata", "row_number", "row_number_", "file_path", "FILE_NUMBER", "row_number_in_corpus", "score", "keep_id", "component_id", "id"]


@pytest.mark.parametrize("stage", ["keep_good", "drop_copies", "drop_near_copies"])
def test_columns_of_any_name_change_nothing(spark, scratch_dir, stage):
    rows = [(i, _text(i % 30), "s") for i in range(40)]
    plain = _written(spark, rows, f"{scratch_dir}/plain")
    more = plain.selectExpr("*", *(f"'x' as `{name}`" for name in CLASHING))
    more.repartition(2).write.parquet(f"{scratch_dir}/more")
    more = spark.read.parquet(f"{scratch_dir}/more")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    found = getattr(corpus_pipeline, stage)(spark, more, scratch_dir)
    assert found.columns == more.columns
    assert _rows(found) == _rows(getattr(corpus_pipeline, stage)(spark, plain, scratch_dir)) and not found.isEmpty()


def test_mix_and_pieces_take_every_row(spark, scratch_dir):
    docs = spark.createDataFrame([(i, _text(k), "s") for k, i in enumerate([None, None, 1, 1])] + [(1, _text(3), "s")], SCHEMA)
    mixed = corpus_pipeline.mix(spark, docs, scratch_dir)
    assert {(r.doc_id, r.text) for r in mixed.collect()} >= set(_rows(docs))
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    found = corpus_pipeline.encode(spark, docs, scratch_dir).collect()
    assert Counter(r.doc_id for r in found) == {None: 2, 1: 3}
