"""Jobs: operators composed over input tables and lake zones, one function per job."""
