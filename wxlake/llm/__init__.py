"""Training-corpus operators over tables of documents and web pages.

Each module holds one operator on DataFrames with its own parameters;
``queries`` applies them to the ``documents`` and ``pages`` tables of a folder.
Modules that run Python on executors need this package there (installed, or
passed with ``--py-files``).
"""
