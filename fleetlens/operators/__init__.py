"""DataFrame-to-DataFrame operators: the reliability report, the dataset
profile, rate breakdowns, data-quality checks and drive histories."""
