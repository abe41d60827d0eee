"""The quality classifier on labelled documents that it was not trained on."""

import pytest
from pyspark.sql import functions as F

from tarmac.llm import quality_model


def test_beginnings_count_where_a_text_keeps_using_them():
    assert "walk*" in quality_model.tokens("walking and Walked")
    assert "walk*" not in quality_model.tokens("walking alone")
    assert "walk*" not in quality_model.tokens("walking and walked " + "on " * 300)
    assert quality_model.tokens(None) == quality_model.tokens("") == set()


@pytest.mark.parametrize("half", [0, 1])
def test_held_out_toxic_documents_are_found_and_clean_ones_stay(spark, tables, half):
    docs, labels = (spark.read.parquet(f"{tables}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    in_training = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == half
    start, markers = quality_model.train_markers(docs, quality_model.known_faults(labels.filter(in_training)))
    held_out = docs.join(labels.filter(~in_training), "doc_id").select("quality", "toxic", quality_model.marker_evidence("text", start, markers).alias("chance"))
    clean = (F.col("quality") == 1) & (F.col("toxic") == 0)
    toxic, found, good, lost = held_out.agg(
        F.count_if(F.col("toxic") == 1), F.count_if((F.col("toxic") == 1) & (F.col("chance") >= 0.5)),
        F.count_if(clean), F.count_if(clean & (F.col("chance") >= 0.5)),
    ).first()
    assert found >= 0.95 * toxic
    assert lost <= 0.005 * good
