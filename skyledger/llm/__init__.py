"""Preparation of text corpora for training language models.

Each module holds one operator over plain DataFrames (documents, pages or
conversations) and, at its end, the job that applies it to the tables of one
data folder.
"""
