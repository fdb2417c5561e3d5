"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame-in, DataFrame-out functions;
`cartlens.llm.queries` applies them to whole tables. Nothing outside this
subpackage imports it.
"""
