"""Each stage of the corpus pipeline on odd rows, and columns whose names the operators use for themselves."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = "doc_id long, text string, lang string, source string, lang_pred string, toxic_score string, ids string, _copy string, `a.b` string, row string"


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Made-up texts of two languages, a toxic word, near copies, and labels in the folder."""
    pick = random.Random(2)
    words = {lang: ["".join(pick.choices(sounds.split(), k=3)) for _ in range(90)] for lang, sounds in {"aa": "ka ko ki ra ru ne", "bb": "sch ung ein tz ab ol"}.items()}
    texts = [(k, " ".join(pick.choices(words[lang], k=40)) + (" grubble" if k % 4 == 0 else ""), lang) for k in range(240) for lang in [pick.choice(["aa", "bb"])]]
    texts += [(300, texts[1][1], "aa"), (1, texts[1][1], "aa"), (301, None, "aa"), (302, " \n", None), (None, texts[3][1], "bb")]
    rows = [(*t, pick.choice(["x", "y", None]), "own", "own", "own", "own", "own", "own") for t in texts]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(240)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.createDataFrame(rows, COLUMNS), folder


def run(spark, table, name):
    docs, folder = table
    got = STAGES[name](spark, docs, folder)
    assert got.columns[: len(docs.columns)] == [f"{c}_before" if name == "tokens" and c == "ids" else c for c in docs.columns]
    rows = got.collect()
    assert all(r["a.b"] == r["lang_pred"] == r["_copy"] == r["row"] == "own" for r in rows)
    assert STAGES[name](spark, docs.limit(0), folder).count() == 0
    return [r.doc_id for r in rows], rows


def test_language_drops_only_texts_without_letters(spark, table):
    ids, _ = run(spark, table, "language")
    assert not {301, 302} & set(ids) and len(ids) >= 240 and ids.count(1) == 2


def test_toxicity_drops_the_toxic(spark, table):
    ids, _ = run(spark, table, "toxicity")
    assert sorted(map(str, ids)) == sorted(map(str, [*(k for k in range(240) if k % 4), 300, 1, 301, 302, None]))


def test_near_copies_keep_the_smallest_id(spark, table):
    ids, _ = run(spark, table, "near copies")
    assert sorted(map(str, ids)) == sorted(map(str, [*range(240), 1, 301, 302, None]))


def test_mix_repeats_whole_rows(spark, table):
    ids, rows = run(spark, table, "mix")
    assert not {301, 302} & set(ids) and {r.source for r in rows} == {"x", "y", None}


def test_tokens_join_the_row(spark, table):
    _, rows = run(spark, table, "tokens")
    assert all(r.ids_before == "own" and r.n_tokens == len(r.ids) and r.restored for r in rows)
