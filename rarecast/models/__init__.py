"""Classifiers, hyperparameter tuning and model explanation.

Boosted-tree models include their own preprocessing and take patient rows. All other classifiers take *examples*:
a DataFrame with a unique ``id``, ``features`` (an array of finite doubles) and ``label`` (0 or 1).
Cross-validation also requires ``fold``. ``predict`` adds its output columns and preserves the input columns.
"""
