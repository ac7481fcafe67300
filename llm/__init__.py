"""Operators that prepare text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and returns DataFrames; the ``*_table`` functions run one
operator over a whole table of a folder. ``corpus_pipeline.py`` chains five of them.
"""
