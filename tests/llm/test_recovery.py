"""Query results are unchanged after losing shuffle output, as happens when an executor is lost."""

import threading

import pytest

from tallyhouse.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_classes,
        queries.repeated_substrings,
        queries.token_records,
    ],
)
def test_query_recovers_from_shuffle_output_loss(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    finished = threading.Event()
    expected = sorted(query(spark, data_dir).collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def inject_shuffle_output_loss():
        for _ in range(3):
            if not finished.wait(0.7):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=inject_shuffle_output_loss)
    fault_injector.start()
    try:
        assert sorted(query(spark, data_dir).collect()) == expected
    finally:
        finished.set()
        fault_injector.join()
