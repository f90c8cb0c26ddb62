"""Sources and sinks for jobs: input tables, output tables, topics and checkpoints."""
