"""Training, persistence and inference for the models that forecast each zone's onshore wind output."""
