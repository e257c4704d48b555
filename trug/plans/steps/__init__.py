"""Individual pipeline steps, runnable as standalone jobs to inspect intermediate results."""
