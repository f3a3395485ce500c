"""Sending a model of bounded size to every executor once."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame


def broadcast_with_code(frame: DataFrame, value: object) -> Broadcast:
    """Broadcast ``value`` in the session of ``frame``, together with the code of its classes."""
    return frame.sparkSession.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the value itself. A plain broadcast would only name the value's classes."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
