"""The stages of the corpus pipeline on odd documents. All texts are made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, dropped_lines string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two languages with a repeated line, copies, a leak, a repeated row and texts without any letter."""
    rng, path = random.Random(4), str(tmp_path_factory.mktemp("corpus"))
    words = {"en": "the quick brown fox jumps over a lazy dog and then walks home with some friends".split(),
             "de": "der schnelle braune Fuchs springt über einen faulen Hund und geht dann nach Hause".split()}
    item = " ".join(f"question{i}" for i in range(30))
    rows = []
    for i in range(120):
        lang = ("en", "de")[i % 2]
        text = " ".join(rng.choice(words[lang]) + str(rng.randrange(40)) for _ in range(60)) + "\r\nAll rights reserved\r\n\r\nEnd " + str(i)
        rows.append((i, text, lang, "site", len(text), -i, f"kept {i}"))
    rows += [(200 + i, rows[5][1], "de", "site", 9, 7, "copy") for i in range(5)]
    rows += [(300, rows[0][1] + " " + item, "en", "x", 1, 1, "leak"), rows[3], (None, rows[7][1] + " more", None, None, None, None, None),
             (400, None, "en", "site", None, 5, "null"), (401, "", "en", "site", 0, 5, "empty"), (402, "12 34", "en", "site", 5, 5, "digits")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_columns_and_do_their_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = {r.doc_id: r for r in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.schema.simpleString() == docs.schema.simpleString(), name
        rows = found.collect()
        assert all((r["row"], r["dropped_lines"]) == (given[r.doc_id]["row"], given[r.doc_id]["dropped_lines"]) for r in rows), name
        kept[name] = {r.doc_id: r.text for r in rows}
    assert not {400, 401, 402} & kept["known_language"].keys() and 0 in kept["known_language"]
    text = kept["without_boilerplate"][10]
    assert "rights" not in text and text.endswith("\r\n\r\nEnd 10")
    assert 5 in kept["one_of_each_group"] and not set(range(200, 205)) & kept["one_of_each_group"].keys()
    assert 300 not in kept["without_leaks"] and 0 in kept["without_leaks"]


def test_every_stage_takes_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, docs, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_a_whole_run_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert not {400, 401, 402, 300, 200} & set(pieces["doc_id"].dropna()) and len(pieces) > 50
