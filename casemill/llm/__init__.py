"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``; some operators also read ``lang``
and ``source``. All operators treat null text as empty, process texts without truncation, and
ignore extra columns regardless of their names. Nothing else in casemill depends on this package.
"""

import sys

from casemill.tasks import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
