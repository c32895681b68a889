"""Machine learning. Standard models come from MLlib; the rest are implemented as Spark jobs.

An *examples table* has a unique ``id``, a ``label`` of 0 or 1 and ``features`` (array<double>).
"""

SEED = 17
