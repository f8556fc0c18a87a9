"""Preparing text, vectors and web pages for training language models.

Each module holds one operator with its own DataFrame interface; ``jobs``
applies them to a folder of tables. Nothing outside this package imports it.
"""
