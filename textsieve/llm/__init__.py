"""Operators that prepare web-scale text for training language models.

Each module holds one operator; ``queries`` applies them to whole tables of
documents, pages or conversations. Nothing else in the library imports this
subpackage.

* ``html_text``           main text of web pages
* ``url_rules``           allow and block rules for URLs
* ``sharding``            size-balanced shards
* ``quality_rules``       quality thresholds that adapt to language and source
* ``near_duplicates``     near-duplicate documents
* ``packing``             documents packed into fixed-length sequences
* ``byte_bpe``            byte-level BPE encoding and decoding
* ``quality_classifier``  a trained quality score
* ``chat_format``         conversations as training text with a loss mask
* ``fingerprints``        comparable document fingerprints
"""
