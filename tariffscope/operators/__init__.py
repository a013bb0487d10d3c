"""DataFrame-to-DataFrame operators. Each takes DataFrames and column names and
returns a lazy DataFrame; none of them collects data to the driver."""
