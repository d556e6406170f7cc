"""Card-fraud scoring on Spark: publish payments, train a model, score a stream and monitor the results."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
