"""Language prediction: accuracy on held-out documents, and odd rows."""

from pyspark.sql import functions as F

from fuelstar.llm import languages


def test_held_out_documents_are_recognised(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = languages.document_languages(spark, sf01).join(docs.select("doc_id", "lang"), "doc_id")
    judged = found.where("held_out AND lang IS NOT NULL")
    assert judged.count() > 200
    assert judged.where("lang = lang_pred").count() >= 0.98 * judged.count()


def test_odd_rows(spark):
    # Invented sentences, one of them very long.
    made = [("en", "the house and the garden are green"), ("pt", "não são ações do coração")] * 20
    docs = spark.createDataFrame([(i, t * (9000 if i == 0 else 1), lang) for i, (lang, t)
                                  in enumerate(made)], "doc_id long, text string, lang string")
    model = languages.train(docs.unionByName(spark.createDataFrame(
        [(90, None, "xx"), (91, "no language", None), (92, "", "yy")], docs.schema)))
    assert model.languages == ["en", "pt"]
    asked = spark.createDataFrame(
        [(0, made[0][1] * 9000), (1, "coração"), (2, None), (3, ""), (4, "12 - 3!"), (4, "THE")],
        "doc_id long, text string").withColumn("score", F.lit("x"))
    found = languages.predict_languages(asked, model).collect()
    assert [(r.doc_id, r.lang_pred) for r in sorted(found)] == [
        (0, "en"), (1, "pt"), (2, "und"), (3, "und"), (4, "en"), (4, "und")]
    assert all(0 <= r.score <= 1 for r in found)


def test_without_training_texts_every_language_is_undetermined(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = languages.train(empty)
    assert languages.predict_languages(empty, model).count() == 0
    one = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert languages.predict_languages(one, model).first().lang_pred == "und"
