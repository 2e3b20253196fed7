"""Preparing text corpora for training language models.

Filters, scans, de-duplication, packing and binary output over tables of
documents and web pages.  Every operator is a Spark job over whole tables;
Python runs inside tasks, on one Arrow batch at a time, where a text has to
be read word by word.
"""
