"""Filters keep further columns of the documents, whatever their names."""

from marketlens.llm.decontamination import decontaminated
from marketlens.llm.repeats import without_repeats
from marketlens.llm.simhash import one_of_each

EXTRA = ["_id", "_shared", "_kept", "print", "shared", "anchors", "fp", "part", "start", "a.b"]


def test_filters_pass_columns_of_any_name(spark):
    passage = " ".join(f"word{k}" for k in range(12))
    texts = [passage, f"first {passage} last", "another text of a few words", None]
    rows = [(k, text, *(f"{name} {k}" for name in EXTRA)) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"`{name}` string" for name in EXTRA)]))
    items = spark.createDataFrame([("item", "no such passage in any of the texts")], "item_id string, text string")
    for left in (without_repeats(docs), one_of_each(docs), decontaminated(docs, items)):
        assert left.columns == docs.columns
        found = {r.doc_id: tuple(r[2:]) for r in left.collect()}
        assert found == {r[0]: r[2:] for r in rows}
    assert {r.doc_id: r.text for r in without_repeats(docs).collect()}[1] == "first  last"
