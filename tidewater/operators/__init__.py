"""Reusable DataFrame operators: ordering (running totals, ranks, quantiles),
distributions (histograms, box statistics, Q-Q points, densities), stats (hypothesis
tests), logit (batched logistic regression), neighbors (kNN join and classifiers) and
knn_estimator (the classifier as a Spark ML estimator)."""
