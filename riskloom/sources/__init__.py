"""I/O for reading input tables and export files and for publishing results."""
