"""Column expressions shared by the loaders, analyses and streams."""

import sys

from pyspark import cloudpickle

# Python functions that run inside executors (pandas UDFs, user functions) are
# shipped with the task by value, so executors need no installed copy of the
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
