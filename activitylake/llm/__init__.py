"""Preparation of text corpora for language-model training, as Spark jobs over whole tables.

Each module holds one operation and the job that applies it to a folder of
tables. The operations take DataFrames and column names, return what they found
in full (spans, texts, token ids), and give a defined result for null, empty and
very long texts. Nothing else in the library imports this package.
"""
