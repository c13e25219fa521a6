"""Statistical models, each evaluated on a holdout period or against a simple baseline."""
