"""Operations for building language-model training data at scale.

Each module holds one operation as a function from DataFrames to a DataFrame;
:mod:`shockpanel.llm.queries` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Send this subpackage's functions to the executors by value, so that they need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
