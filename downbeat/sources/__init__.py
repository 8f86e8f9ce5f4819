"""Raw log readers and storage for job output tables."""
