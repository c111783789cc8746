"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with a general interface; ``queries`` applies them to a folder
of tables. All of them run as Spark jobs over whole tables: Python code, where used, works on
bounded batches inside tasks.
"""
