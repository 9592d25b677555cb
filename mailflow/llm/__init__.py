"""Jobs that prepare text collections for language-model training.

Each module holds one operator over a DataFrame and a thin job function of
``(spark, tables_dir)`` that applies it to a whole table. The tables are
``documents`` (``doc_id, text, lang, source``), ``labels``, ``benchmark``,
``pages`` and ``embeddings``.
"""
