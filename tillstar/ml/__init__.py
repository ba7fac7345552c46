"""Spark machine learning jobs for prediction, segmentation and topic modelling."""
