"""Thresholds and classifiers fitted on labelled pairs, and learned or pretrained text encoders."""
