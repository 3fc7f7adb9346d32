"""Lightweight statistical models, trained and applied using only joins and aggregations.

All models are based on counts and exact medians. This makes results independent of partitioning and allows
leave-one-out evaluation by subtracting an item's counts instead of refitting.
"""
