"""DataFrame operators. Each takes DataFrames and returns a DataFrame, so steps chain with
``DataFrame.transform``; none collects data to the driver."""
