"""Spark pipelines that turn raw public-works contract files into validated tables and reports."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
