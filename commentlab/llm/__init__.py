"""Operations that turn a raw text corpus into language-model training data.

Each module holds one operation with a ``DataFrame -> DataFrame`` interface and
a job that applies it to the tables of one folder.
"""
