FROM ${weekly_means}
