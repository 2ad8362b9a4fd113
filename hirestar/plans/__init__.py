"""Jobs that compose operators: runnable queries, loads, refreshes and reports."""
