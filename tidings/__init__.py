"""Tidings: a Spark-native analytics engine for short public posts.

Posts are filtered and tagged by tracked keywords, their authors' profile
places are resolved against a gazetteer built from stored geocoder answers,
sentences are labelled with a lexicon scorer, a k-means text model offers an
alternative labeller, and reports count sentiment by keyword, country and
time.  Every job is a DataFrame plan, so the same transforms run in batch and
in Structured Streaming.
"""

__version__ = "0.1.0"
