"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Operators that add columns preserve the input
columns, overwriting any with the same name as an output column. Most accept custom output column
names as arguments, and ``frames.with_outputs_renamed`` can rename the outputs of any operator.
"""
