"""Operators that prepare text corpora for training language models.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null texts are treated as empty, and texts are never truncated;
- null ids are valid and sort last, and rows with the same id but different texts are distinct
  documents;
- other columns are never read, regardless of their names;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

from ebbwatch import errors

# Ship this package's code in task closures, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
