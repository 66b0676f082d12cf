"""Tests for limiting the size of Arrow batches sent to Python workers."""

import pyarrow as pa

from riskloom.llm.batches import (
    BATCH_SIZE_CONFIG_KEY,
    iter_batch_slices,
    configure_arrow_batch_size,
)


def test_limits_arrow_batch_size_unless_user_configured(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    configure_arrow_batch_size(session)
    texts_df = session.range(2000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    assert (
        max(texts_df.mapInArrow(get_batch_sizes, "n_bytes bigint").collect()).n_bytes
        < 5 * 1024**2
    )

    session.conf.set(BATCH_SIZE_CONFIG_KEY, "123456789")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_SIZE_CONFIG_KEY) == "123456789"


def test_batch_slices_are_non_empty_and_never_split_texts():
    texts = pa.array(["aa", None, "bb", "c" * 9, "", "d"])
    assert list(iter_batch_slices(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
