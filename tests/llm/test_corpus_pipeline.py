import os

import corpus_pipeline
from metalstream.llm.decontamination import benchmark_overlaps
from metalstream.llm.near_dedup import near_duplicates
from metalstream.sources.tables import read_table


def test_each_stage_takes_effect(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, root, "documents")
    tokens = corpus_pipeline.run(spark, root)
    assert tokens.columns == [*docs.columns, "ids", "char_starts", "char_ends"]
    left = {r.doc_id: r for r in tokens.collect()}
    kept = {r.doc_id for r in near_duplicates(docs).collect() if r.kept}
    leaks = {r.doc_id for r in benchmark_overlaps(docs, read_table(spark, root, "benchmark")).collect()}
    assert set(left) <= kept - leaks and len(left) >= 0.95 * len(kept - leaks)
    assert all(r.ids and "@mail" not in r.text and r.n_chars == len(r.text) for r in left.values())


def test_stages_take_odd_and_no_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, root, "documents")
    odd = docs.limit(3).unionByName(docs.limit(3)).unionByName(spark.createDataFrame([(None,) * 5, (5, "", None, None, None)], docs.schema))
    for rows in (odd, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            result = stage(spark, rows, root)
            assert result.columns[:5] == docs.columns and result.count() <= rows.count()


def test_near_duplicates_are_removed_by_row(spark):
    # Texts made up for the test: id 5 stands for a copy of id 3 and for a text of its own.
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(3, text), (5, text), (5, "a text that no other document holds"), (7, "this row is repeated"), (7, "this row is repeated"), (None, text + " more")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in left) == [rows[0], rows[2], rows[3]]
