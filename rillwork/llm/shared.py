"""Broadcast this package's objects to executors that do not have the package installed."""

from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class SharedValue[T]:
    """A broadcast variable that also serializes the value's class definition. The value must have a bounded size."""

    def __init__(self, spark: SparkSession, value: T):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> T:
        return cloudpickle.loads(self._pickled.value)
