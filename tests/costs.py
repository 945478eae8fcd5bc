"""Collect Spark's shuffle, output and result size task metrics for the jobs in a code block."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

METRICS = ("shuffleWriteBytes", "shuffleWriteRecords", "outputRecords", "resultSize")


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter that is populated on exit with each metric summed over the block's stages."""
    spark_context = spark._jsc.sc()

    def iter_stages_newest_first() -> Iterator:
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            spark_context.statusStore()
            .stageList(None, False, False, no_quantiles, [])
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    totals = Counter()
    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    yield totals
    for stage in iter_stages_newest_first():
        if stage.stageId() <= last_stage_id:
            break
        totals.update({metric: getattr(stage, metric)() for metric in METRICS})
