"""Structured Streaming versions of the loads and reports.

Late data is never dropped, so state is unbounded and unsuitable for a state store. It is persisted in
warehouse tables instead, and each micro-batch touches only the partitions it changes. Every write
records the batch ID, so a batch replayed after a restart is applied exactly once.
"""
