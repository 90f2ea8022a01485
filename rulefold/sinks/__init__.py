"""Writers that commit a job's output atomically."""
