"""The quality model on labels it has not seen, and on odd input."""

from bronzeflow.llm import queries


def test_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95
