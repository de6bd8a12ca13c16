"""Batch jobs that write to a warehouse or a model directory. Each is safe to interrupt and rerun."""
