"""An orders star schema and four queries based on the Star Schema Benchmark (O'Neil, O'Neil and Chen, 2009)."""
