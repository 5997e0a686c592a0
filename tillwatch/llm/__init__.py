"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its array code is pickled by value with each
task, so executors need numpy, pyarrow and the tokenizer libraries, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
