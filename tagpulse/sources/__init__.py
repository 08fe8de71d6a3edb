"""Readers for the raw inputs.

Raw inputs are kept as tables of text (log lines, dictionary lines) and of
stored API answers (JSON page bodies).  The readers split and type them with
declared positions and schemas, and send what cannot be used to quarantine
outputs instead of failing the whole job.
"""
