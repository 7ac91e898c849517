"""Fitted stages (``pyspark.ml`` estimators and models), leaf-capped random
forests, the stacked regression and its evaluation."""
