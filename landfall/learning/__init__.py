"""Spark ML models trained on the loaded feeds and the load history.

Each model is trained on earlier data, saved, reloaded, and evaluated on later, held-out data.
"""
