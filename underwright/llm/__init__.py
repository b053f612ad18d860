"""Operators that turn a web crawl into training data for a language model.

The rest of the library does not depend on this package. ``jobs`` applies each operator to the tables in a data folder.

All operators follow the same conventions. They read only the specified columns. Operators that annotate rows return
their input with an additional struct column named by ``output``, replacing any existing column of that name. Temporary
columns never collide with input columns. IDs are integers. Intermediate results reused across steps are materialized in
the session's shared folder and all randomness is seeded, so executor loss can slow a job but does not affect results.
"""
