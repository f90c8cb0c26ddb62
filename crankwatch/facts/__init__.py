"""Domain definitions shared across jobs, such as readings, runs, faults and disconnects."""
