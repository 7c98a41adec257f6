"""A Spark lakehouse for a city's service requests: raw Bronze, typed Silver and aggregated Gold."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle worker-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
