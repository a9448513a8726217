"""Preparation of text collections for language-model training.

Every module holds one operator as DataFrame functions with their own
parameters, and a job ``(spark, base_dir)`` that applies it to the
``documents`` table of a folder.  Nothing else in the library imports this
subpackage.
"""
