"""Operators that prepare a text corpus for training a language model.

They filter (``quality_rules``, ``rule_ensemble``, ``toxicity``), remove near-duplicates (``simhash``),
extract articles (``templates``), search embeddings (``multi_index``), tokenize (``token_counts``,
``sentence_pieces``), pack (``packing``) and store (``token_files``). ``jobs`` runs each of them on a
folder of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# As with ``zonetag.kernels``, pickle by value so the code is shipped to executors with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
