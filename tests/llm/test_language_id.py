import os

from metalstream.llm.language_id import document_languages, held_out, identify, learn_dictionaries
from metalstream.sources.tables import read_table


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = document_languages(spark, root).where("held_out").join(read_table(spark, root, "documents"), "doc_id").collect()
    assert len(rows) > 200
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.98 * len(rows)
    assert sum(r.rejected for r in rows) <= 0.02 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.001"), "documents")
    dictionaries = learn_dictionaries(docs.where(~held_out(docs.doc_id)))
    texts = [None, "", "12 !? 3", "the and of the " * 20000, "the and of the " * 20000]
    odd = spark.createDataFrame([(None, t, 1) for t in texts], "doc_id long, text string, score int")
    rows = {r.text: (r.lang_pred, r.rejected) for r in identify(odd, dictionaries).collect()}
    assert rows[None] == rows[""] == rows["12 !? 3"] == ("und", True)
    assert rows[texts[3]][0] == "en"


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert learn_dictionaries(docs) == {}
    assert [(r.lang_pred, r.rejected) for r in identify(docs, {}).collect()] == [("und", True)]
    assert identify(docs.limit(0), {}).collect() == []
