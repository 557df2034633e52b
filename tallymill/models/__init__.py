"""Imbalanced classification with resampling-based evaluation and tuning, plus linear regression.

With MLlib, a thousand splits or thousands of grid points would each need a separate fit with its
own passes over the data. Here all models in an experiment share the same passes. Tasks reduce their
rows to partial sums, Spark aggregates those by fit and slot, and the fitted decision rules are then
joined to the test rows, where one more aggregation produces the confusion matrix counts.
"""
