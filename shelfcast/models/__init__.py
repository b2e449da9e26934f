"""Model training and scoring. Rows stay on executors; only model-sized aggregates are collected."""
