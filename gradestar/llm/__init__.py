"""Operators that prepare a text corpus for training a language model. No other package imports this one."""
