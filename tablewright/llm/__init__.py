"""Preparation of text for training language models: filtering, near-duplicate removal, privacy,
mixing, packing, chat formatting, page text and exact vector search.

Every module takes and returns DataFrames.  The ``*_table(spark, source_dir)`` functions apply an
operator to the Parquet tables of one folder.
"""
