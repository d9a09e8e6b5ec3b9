"""Column expressions shared by the jobs: time, money and JSON."""
