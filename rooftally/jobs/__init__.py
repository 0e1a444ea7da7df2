"""End-to-end batch jobs. Each takes its inputs and an output location, writes its results and logs a report."""
