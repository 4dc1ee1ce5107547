"""Detect and redact personally identifiable information (PII).

- ``patterns``: rule-based detectors whose matches are always redacted.
- ``candidates``: high-recall candidate span generation and feature extraction.
- ``boosting`` and ``model``: the boosted trees and calibrated thresholds that classify candidates.
- ``examples``: synthetic training examples for corpora that have no annotated spans.
- ``redaction``: the DataFrame operators for detection and redaction.
"""
