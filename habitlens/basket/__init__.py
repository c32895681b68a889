"""A next-basket recommender that predicts which products each customer is likely to buy next.

Products are represented by purchase features, optionally clustered, and linked to their nearest
neighbours. A customer's most purchased products serve as seeds, and the seeds' neighbours are the
candidates that are ranked to produce the recommendations.
"""

DEFAULT_TOP_K = 10
