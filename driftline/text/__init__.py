"""Labelled corpora, document features, and training and evaluation of text classifiers."""
