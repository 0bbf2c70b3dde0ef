"""Operators that prepare text corpora for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column; some operators also read ``lang`` and
``source``. Unless documented otherwise, operators handle edge cases as follows:

* Null text is treated as an empty string. Text is never truncated.
* Every row is a document, including duplicate rows and rows with a null ID.
* Empty input produces an empty result with the usual schema.
* Extra columns pass through, but are overwritten if they share a name with an output column.

Nothing else in the library imports this package. Its code is pickled by value with each task, so it does not need to be
installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
