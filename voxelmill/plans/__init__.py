"""End-to-end batch jobs. Each validates its input, quarantines rejected data, and writes to one output folder."""
