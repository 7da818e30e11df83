"""Text preprocessing operators for language model training.

Each module contains one DataFrame operator or shared utilities. `queries` applies the operators
to the tables in a corpus directory. Nothing else in the library depends on this package.
"""
