"""Passages of benchmark items in documents, against a search of every window in every text."""

import hashlib
import re

import pytest

from salesmart.llm import benchmark_passages
from salesmart.llm.benchmark_passages import document_test_passages, with_test_passages, without_test_passages

ITEM = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [(10, ITEM), (9, "Short, item!"), (9, "Short, item!"), (2, ""), (3, None), (4, f"zero {ITEM}"), (None, "no id here")]
DOCUMENTS = [
    (1, f"Before that: {ITEM.upper()}; after that."),
    (2, "one two three four five six seven eight nine ten"),
    (3, "one two three four five six seven eight nine and ten eleven twelve"),
    (4, "a short--item, and a short item; shorts item"),
    (5, None),
    (6, ""),
    (7, "…É ... \x7f"),
    (8, "x" * 3_000_000 + " short item " + "word " * 500_000 + ITEM),
    (8, "no id here"),
    (None, f"{ITEM} {ITEM}"),
]


def words(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(documents, items):
    windows = {}
    for item, text in items:
        some = words(text)
        for start in range(max(len(some) - 9, 1) if some else 0):
            windows.setdefault(tuple(some[start : start + 10]), set()).add(item)
    lengths = {len(window) for window in windows}
    for doc_id, text in documents:
        some, hit, found = words(text), set(), set()
        for length in lengths:
            for start in range(len(some) - length + 1):
                if (window := tuple(some[start : start + length])) in windows:
                    hit.update(range(start, start + length))
                    found |= windows[window]
        names = sorted(str(item) for item in found if item is not None)
        yield doc_id, len(some), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)


def tables(spark, documents, items):
    return (
        spark.createDataFrame([(*row, 1, "clash") for row in documents], "doc_id long, text string, n_words int, _passages string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )


def digests(spark, folder):
    return sorted((tuple(row) for row in document_test_passages(spark, folder).collect()), key=str)


@pytest.mark.parametrize("windows_per_part", [250_000, 2])
def test_every_occurrence_is_found(spark, tmp_path, monkeypatch, windows_per_part):
    monkeypatch.setattr(benchmark_passages, "WINDOWS_PER_PART", windows_per_part)
    for name, table in zip(("documents", "benchmark"), tables(spark, DOCUMENTS, ITEMS)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert digests(spark, str(tmp_path)) == sorted(expected(DOCUMENTS, ITEMS), key=str)


def test_passages_of_whole_tables(spark, odd):
    documents, items = [[tuple(row) for row in spark.read.parquet(f"{odd}/{name}.parquet").select(key, "text").collect()]
                        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))]
    found = digests(spark, odd)
    assert found == sorted(expected(documents, items), key=str)
    assert any(row[-1] for row in found)


def test_passages_are_cut_or_documents_left_out(spark):
    documents, items = tables(spark, DOCUMENTS, ITEMS)
    cut = without_test_passages(documents, items)
    assert cut.columns == documents.columns
    texts = {row.doc_id: row.text for row in cut.where("doc_id < 8").collect()}
    assert texts[1] == "Before that: ; after that."
    assert texts[2] == "" and texts[3] == DOCUMENTS[2][1] and texts[5] is None
    assert texts[4] == "a , and a ; shorts item"
    assert not with_test_passages(cut, items).where("size(passages.spans) > 0").count()
    clean = without_test_passages(documents, items, whole_documents=True)
    assert sorted(row.doc_id for row in clean.collect()) == [3, 5, 6, 7]


def test_empty_tables(spark):
    documents, items = tables(spark, [], [])
    assert with_test_passages(documents, items).count() == 0
    documents, _ = tables(spark, DOCUMENTS[:2], [])
    assert with_test_passages(documents, items).where("size(passages.spans) = 0").count() == 2
