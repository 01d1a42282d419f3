"""Boosted-tree models, trained either per dataset as independent Spark groups or as one pooled model over all rows.

MLlib runs a separate series of jobs for each model, so it doesn't scale to a model per dataset, candidate and fold,
and it supports neither leaf regularisation nor missing values. Spark therefore distributes the training, while
``trees`` and ``boosting`` implement the NumPy routines that each task runs on its own data.
"""
