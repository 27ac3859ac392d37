"""Operators that prepare a text corpus for training language models.

Each module defines one operator, which takes and returns DataFrames; ``queries`` applies them to the
tables of a data folder. Unless its docstring says otherwise, an operator

* treats null text as an empty string, and processes texts of any length without truncation;
* returns an empty DataFrame for empty input;
* preserves the input columns when it adds new ones, overwriting any with the same name.
"""
