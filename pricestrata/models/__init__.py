"""Fit, score and explain models of the twelve-month excess return."""

from pyspark import cloudpickle

import pricestrata

# Pickle the helpers used in tasks by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(pricestrata)
