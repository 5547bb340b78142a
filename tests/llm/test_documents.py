from __future__ import annotations

from pyspark.sql import functions as F

from feedloom.llm.documents import select_keyed_texts, anti_join_docs
from feedloom.llm.runtime import materialize
from tests.llm.corpus import make_document_rows, table
from tests.support import count_shuffled_rows


def test_anti_join_does_not_shuffle_retained_text_when_broadcast_is_disabled(spark):
    docs = materialize(
        table(spark, make_document_rows([f"text {i}" for i in range(2000)])), "test"
    )
    excluded_keys = materialize(
        select_keyed_texts(docs).filter(F.col("doc_id") < 100).drop("text"), "test"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        retained_docs = anti_join_docs(docs, excluded_keys)
        assert sorted(row.doc_id for row in retained_docs.collect()) == list(
            range(100, 2000)
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert count_shuffled_rows("text", retained_docs) == 100
