"""Jobs that clean, filter and pack text corpora for training language models."""

import sys

from pyspark import cloudpickle

# The functions that run in Python workers travel with their tasks, so executors need no installed
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
