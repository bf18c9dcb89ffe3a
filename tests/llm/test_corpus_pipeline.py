"""The corpus pipeline on small tables with nulls and repeats."""

from __future__ import annotations

from corpus_pipeline import STAGES, keep_identified, keep_one_of_each_group, run


def test_stages_decide_what_the_next_one_sees(spark, data_root, out_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, [docs.count()]
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out_root}/stage-{name}")
        docs = spark.read.parquet(f"{out_root}/stage-{name}")
        seen.append(docs.count())
        if name != STAGES[-1][0]:
            assert docs.columns == columns
    assert seen[0] > seen[1] > seen[2] < seen[3] == seen[4]


def test_run_ends_with_token_ids(spark, data_root):
    assert run(spark, f"{data_root}/sf0.001").where("size(ids) > 0").count() > 100


def test_rows_are_judged_apart_from_their_ids(spark):
    """The texts are made up for the test."""
    one, two, three = ("the boat was on the river", "they had to row to the mill", "it rained all day and all night")
    rows = [(1, one), (1, "12 %"), (2, one), (2, two), (3, three), (3, three), (None, three), (None, "a quiet road led out of the town"), (None, "...")]
    docs = spark.createDataFrame([(k, text, "en", "s") for k, text in rows], "doc_id long, text string, lang string, source string")
    found = keep_identified(spark, docs, "")
    assert sorted((str(r.doc_id), r.text) for r in found.collect()) == sorted((str(k), text) for k, text in rows if text not in ("12 %", "..."))
    kept = keep_one_of_each_group(spark, found, "").collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted([("1", one), ("2", two), ("3", three), ("None", rows[7][1])])
