"""Held-out accuracy of the toxicity scores."""

from pyspark.sql import functions as F

from salesmart.llm.toxicity import fit_toxicity, held_out, toxicity_scores


def test_held_out_documents_are_told_apart(spark, sf001):
    scores = toxicity_scores(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    held = scores.where("held_out and toxic is not null").select("score", "predicted", "toxic").collect()
    toxic = [row.score for row in held if row.toxic]
    clean = [row.score for row in held if not row.toxic]
    ranked = sum((t > c) + 0.5 * (t == c) for t in toxic for c in clean) / (len(toxic) * len(clean))
    assert ranked > 0.75
    assert sum(row.predicted for row in held if not row.toxic) <= 0.05 * len(clean)


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, 5.0), (2, "", 5.0), (2, "", 5.0), (None, "A b! " * 50_000, 5.0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (2, 0), (None, 1)], "doc_id long, toxic int")
    scored = fit_toxicity(documents, labels).score(documents).collect()
    assert [(row.score, row.predicted) for row in scored] == [(0.0, 0)] * 4
    assert fit_toxicity(documents.limit(0), labels).score(documents.limit(0)).count() == 0


def test_made_up_insults_are_learned(spark):
    # Made-up sentences; the third word carries the label.
    rows = [(n, f"Well you {'blorp' if n % 3 == 0 else 'friend'}{n % 7} said {n}", int(n % 3 == 0)) for n in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = documents.select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    scored = fit_toxicity(documents.drop("toxic"), labels).score(documents).collect()
    assert all(row.predicted == row.toxic and 0 <= row.score <= 1 for row in scored)
