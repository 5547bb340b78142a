from __future__ import annotations

from feedloom.llm.runtime import SMALL_BATCH_CONF, set_small_batch_defaults


def test_small_batch_defaults_do_not_override_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "77")
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    set_small_batch_defaults(session)
    assert [session.conf.get(key) for key in SMALL_BATCH_CONF] == ["4m", "77"]
