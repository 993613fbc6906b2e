"""Jobs: detector surfaces run incrementally with sinks and resume points."""
