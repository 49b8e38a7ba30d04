"""End-to-end batch jobs. Each publishes its tables atomically and can be rerun if interrupted."""
