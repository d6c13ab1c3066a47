"""Frozen serving artifacts: the request contract, model, calibrator and decision threshold."""
