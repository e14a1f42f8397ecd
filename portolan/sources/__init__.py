"""Reading raw inputs and reading and writing stored tables."""
