"""Operators that turn a raw text corpus into training data for a language model.

Input documents have an integer ``doc_id`` and a ``text`` column. Null text is treated as empty. Other columns are
either dropped or passed through unchanged, regardless of their names. Intermediate tables are written to the session's
shared folder, so losing an executor only requires rerunning its own tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle the Python code by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
