"""Approximate aggregations over the full history, using fixed-size sketches to avoid shuffling card rows."""
