"""Table-building jobs and the questions answered from their output."""
