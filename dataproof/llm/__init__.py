"""Text corpus preparation for language model training.

Each operator has its own module, `jobs` applies the operators to the corpus tables, and `support`
contains shared utilities. Nothing else in the library depends on this subpackage.

Every operator takes its input column names as parameters and reads no other columns, so extra
columns can have any name.
"""
