"""Prepare text corpora for language-model training: scan, filter, deduplicate, mix and encode.

Nothing else in the library depends on this package.
"""

from petalworks.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
