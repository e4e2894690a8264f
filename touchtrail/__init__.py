"""Customer-journey and marketing-attribution analytics on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy helpers used in tasks are serialized with their closures
# and the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
