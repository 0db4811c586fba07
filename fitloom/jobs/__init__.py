"""Batch entry points: each reads its inputs, runs the operators, reports and publishes its outputs."""
