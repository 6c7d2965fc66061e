"""Text preparation for language-model training: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this subpackage. :mod:`ridemart.llm.corpus` defines the input
contract shared by all of its operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
