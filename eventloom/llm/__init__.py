"""Preparation of text corpora for language-model training.

Every operator takes DataFrames or columns and returns the same; the functions
in ``queries`` apply them to the tables of a folder.  Tokenizer files are given
as paths, by default inside the folder that ``TOKENIZER_DIR`` names.
"""
