"""Spark jobs that collect, clean, store and analyse rotation data from pet exercise wheels."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers that run inside tasks are serialized with them and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
