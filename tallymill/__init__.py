"""Data wrangling, exploratory statistics and imbalanced classification on Apache Spark."""
