"""Models trained on the star schema. Each uses a time-based or row-based holdout for evaluation."""
