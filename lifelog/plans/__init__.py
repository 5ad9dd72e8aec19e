"""Jobs that read inputs, run the operators and write the stored tables."""
