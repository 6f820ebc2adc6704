"""Jobs: the analyses wired to the received tables, plus the jobs that write tables."""
