"""Preparation of text corpora for training language models.

Each module is one operator over a table of documents (or of conversations):
``personal_data``, ``secrets`` and ``licenses`` find spans in texts;
``near_duplicates`` and ``repeated_passages`` find copies; ``decontamination``
finds passages of benchmark items; ``quality`` and ``scoring`` measure texts
with language models counted from the corpus; ``chat`` rebuilds and formats
conversations; ``pieces`` and ``byte_pairs`` encode and decode texts as subword
pieces and byte-level tokens; ``clustering`` groups vectors; ``phrases`` finds
words that belong together.
``corpus_queries`` applies them with production parameters to a folder of tables.
"""
