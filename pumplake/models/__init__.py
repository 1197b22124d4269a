"""Models built on the data lake: forecasting, risk scoring, clustering, similarity search and a search index.

To avoid data leakage, supervised models are evaluated on entire held-out wells, and features are point-in-time
correct: they use no data later than the row itself.
"""
