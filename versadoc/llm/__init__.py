"""Operators for preparing language-model training data from the ``documents`` table.

Each module holds one operator with its own general interface, and a thin
function of ``(spark, tables_folder)`` that applies it to a whole table.
Nothing outside this subpackage imports it.
"""
