"""Operators that prepare web documents as language-model training data.

Each module holds one operator with its own general interface; ``reports``
applies each of them to a folder of exported tables.
"""
