"""Text corpus preprocessing for language model training.

Filtering      ``url_filter``, ``toxicity``, ``decontamination``, ``lm_scoring``
Deduplication  ``exact_dedup``, ``near_dedup``, ``line_dedup``
Formats        ``warc``, ``token_shards``, ``packing``
Jobs           ``jobs`` applies each operator to a directory of tables

Document operators read the columns ``doc_id`` (bigint) and ``text``. The rest of the library
does not depend on this subpackage.
"""
