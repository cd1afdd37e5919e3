"""Preparing text, web pages and vectors for language-model training, as Spark jobs.

Functions of this package travel with the jobs that call them, so executors need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
