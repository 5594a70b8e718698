"""Operators that prepare text corpora for training language models.

The functions that run inside Spark's Python workers travel with the task, so
executors need Python and the packages named in the README but no copy of this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
