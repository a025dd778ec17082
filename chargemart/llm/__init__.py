"""Text preprocessing operators for language model training.

Unless documented otherwise, document operators preserve all input rows and columns, including duplicate
rows and null IDs. They append their output columns, overwriting input columns of the same name, and treat
null text as an empty string. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need dependencies such as numpy installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
