"""Training data preparation for language models: extraction, filtering, deduplication, mixing and packing.

A documents table has at least ``doc_id`` and ``text``. Each operator reads only its documented columns, so other
columns may have any name. Null text is treated as an empty string, and empty input produces empty output.
"""

from orecart.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
