"""Operators that prepare text for language-model training.

Each module holds one operator on DataFrames; :mod:`tickflow.llm.queries`
applies them to a folder of tables with production settings.
"""
