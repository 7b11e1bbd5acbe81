"""Spark jobs that turn spreadsheets of assessment grades into a star schema, reports and SQL answers."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
