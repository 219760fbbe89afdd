"""DataFrame -> DataFrame jobs.  Each takes and returns DataFrames with named columns."""
