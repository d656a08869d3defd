"""Operators that turn a corpus of documents into training data for language models.

Cleaning: ``quality``, ``toxicity``, ``near_duplicates``, ``repeats`` and ``personal_data``.
Structure: ``syncmers``, ``neighbours``, ``clustering`` and ``conversation_trie``. Output:
``sentence_pieces``, ``token_files``, ``packing`` and ``sharding``. A module holds the job that
reads a folder of tables, the operator on DataFrames, and the algorithm that runs inside its tasks.
Nothing else in the library depends on this package.
"""
