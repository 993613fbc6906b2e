"""Operators that prepare text, page, chat and vector corpora for model training.

Every module offers functions from DataFrame to DataFrame; nothing else in the
library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# The functions that run on executors travel with the job, so the library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
