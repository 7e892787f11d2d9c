"""Text corpus preprocessing for language model training.

Unless stated otherwise, operators take *documents*: a DataFrame with an integer ``doc_id`` column
and a ``text`` column. Both may contain duplicates and nulls. Other columns are passed through,
except that an output column replaces an input column of the same name.

Multi-pass operators materialize intermediate results as tables in the session's shared directory,
so most of their work runs eagerly and losing an executor requires recomputing only one pass.
"""
