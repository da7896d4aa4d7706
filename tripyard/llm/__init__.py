"""Operators for preparing text corpora: filtering, deduplication, decontamination, packing and output.

Every operator takes and returns DataFrames and reads whole texts.  ``tripyard.llm.queries`` has one function
of ``(spark, data_dir)`` per operator that applies it to a folder's ``documents`` table.
"""
