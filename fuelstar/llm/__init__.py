"""Preparation of text corpora for language-model training.

Each module holds one operator: a general DataFrame function and a job that
applies it to a stored table. Jobs take ``(spark, data_dir)``.
"""
