"""A Spark data lake for urban weather, bike-share and air-quality feeds."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers that run on executors are serialized with their tasks.
# The package then only needs to be installed where the application is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
