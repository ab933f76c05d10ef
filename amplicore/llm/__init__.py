"""Preparation of text corpora for language-model training.

Every module holds one operator on DataFrames and, below it, the job that
applies it to the tables of a data folder. Shared helpers: ``textarrays``
(hashes of words and byte windows over whole Arrow batches), ``components``
(connected components of a table of links).
"""
