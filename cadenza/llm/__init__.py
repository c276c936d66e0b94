"""Preparing text corpora for language-model training: deduplication, language identification,
source mixing, packing, sharding and scoring, each as a Spark job over a table of documents."""
