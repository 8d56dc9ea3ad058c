"""Learned models over silver readings, trained and applied with Spark ML.

Training data is split by time (a model learns from earlier readings and is scored on
later ones). Estimators are Spark ML's distributed tree and linear learners; features
are assembled in the JVM, so no Python runs per row.
"""
