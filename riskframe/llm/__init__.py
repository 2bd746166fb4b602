"""Preparing web text as training data: archives, filters, de-duplication, scoring and mixing.

Operators take and return DataFrames and keep general interfaces; ``jobs`` applies them to a data
folder holding ``documents``, ``pages``, ``labels`` and ``benchmark`` tables. Work on whole texts is
done on the bytes of Arrow batches with numpy (``texts``), inside tasks that Spark schedules.
"""
