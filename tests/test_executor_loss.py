"""Check that job results are unchanged by repeated loss of all cached blocks and shuffle output."""

import pytest
from pyspark.sql import DataFrameWriter

from tallyloom.plans import datasets, graph, spam
from tests.comparing import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Drop the only executor's shuffle output and cached blocks, as Spark does on executor loss."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job, options",
    [
        (graph.pagerank_all_nodes, {"iterations": 2}),
        (spam.spam_train, {"passes": 2, "shard_size": 4, "shuffle": True}),
        (datasets.rolling_features, {}),
    ],
    ids=["ranking", "training", "windows"],
)
def test_recovers_from_executor_loss_before_every_action(
    spark, odd, monkeypatch, job, options
):
    expected = job(spark, odd, **options).toArrow()

    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            simulate_executor_loss(spark)
            return action(*args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    for cls, name in [
        (df_class, "checkpoint"),
        (df_class, "toArrow"),
        (DataFrameWriter, "parquet"),
    ]:
        monkeypatch.setattr(cls, name, with_executor_loss(getattr(cls, name)))
    assert_same_rows(job(spark, odd, **options), expected)
