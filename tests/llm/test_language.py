"""Language identification by its accuracy on held-out documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from voltlake.llm.language import document_languages, fit, identify


def test_held_out_accuracy(spark, sf01):
    found = document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id")
    held = found.filter("held_out AND lang IS NOT NULL AND lang_pred <> 'und'")
    right, accepted, n, score = held.agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg((~F.col("rejected")).cast("int")), F.count("*"), F.max("score")
    ).first()
    assert n > 250 and right > 0.97 and accepted > 0.9 and score <= 1


def test_odd_rows(spark):
    # invented rows in two invented languages
    rows = [(f"{a}{i} {a * 2} {b}", a, 1) for i in range(40) for a, b in (("tha", "ing"), ("öch", "keit"))]
    docs = spark.createDataFrame(rows, "text string, lang string, score int")
    model = fit(docs)
    asked = spark.createDataFrame([("tha thatha",), ("ÖCH öchöch" * 200_000,), ("öch",), (None,), ("",), ("12 %!",), ("tha thatha",)], "text string")
    found = asked.select(identify(spark, F.col("text"), model).alias("x")).select("x.*").collect()
    assert [r.language for r in found] == ["tha", "öch", "öch", "und", "und", "und", "tha"]
    assert [r.score for r in found][3:6] == [0, 0, 0]
    assert fit(docs.limit(0)) is None
    assert asked.select(identify(spark, F.col("text"), None)["language"]).distinct().collect()[0][0] == "und"
