"""Tests for the DataFrame helpers shared by the corpus operators."""

import pyarrow as pa

from tallyward.llm.frames import limit_arrow_batches, task_count


def max_batch_size(session) -> int:
    def compute_max_bytes(batches):
        yield pa.record_batch({"size": [max(batch.nbytes for batch in batches)]})

    limit_arrow_batches(session)
    texts_df = session.range(0, 3000, 1, 1).selectExpr("repeat('x', 4000) AS text")
    return texts_df.mapInArrow(compute_max_bytes, "size long").first().size


def test_arrow_batch_size_is_limited_unless_overridden(spark):
    assert max_batch_size(spark.newSession()) < 2_200_000
    large_batch_session = spark.newSession()
    large_batch_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    assert max_batch_size(large_batch_session) > 8_000_000


def test_task_count_scales_with_data_size_up_to_shuffle_limit():
    assert [
        task_count(total, 10**6) for total in (0, 10**6, 10**6 + 1, 10**10, 10**14)
    ] == [1, 1, 2, 10_000, 100_000]
