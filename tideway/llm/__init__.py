"""Operators that prepare a text corpus for training a language model.

Every operator takes a DataFrame of documents and returns it with result columns added. An input
column with the same name as a result column is overwritten; all others pass through unchanged.
"""

from pyspark import cloudpickle

import tideway

# Serialize the library's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(tideway)
