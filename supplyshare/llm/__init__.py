"""Operators that prepare text corpora for language-model training, each one a Spark job."""
