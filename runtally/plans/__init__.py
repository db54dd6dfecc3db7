"""Plans: the usage queries over tables and the end-to-end file jobs."""
