"""Feature engineering: build training and scoring inputs from warehouse tables."""
