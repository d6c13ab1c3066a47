"""Operators for training run artifacts: histories, rankings and feature weights."""
