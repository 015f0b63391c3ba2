"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator as plain functions of DataFrames;
``tableflow.llm.jobs`` applies them to the tables of a source folder.
"""
