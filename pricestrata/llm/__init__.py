"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it."""

from pyspark import cloudpickle

import pricestrata

# Serialize task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(pricestrata)
