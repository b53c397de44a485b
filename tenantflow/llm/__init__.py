"""Operators for preparing language-model training data at scale.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to whole tables under a data folder.
"""
