"""Jobs: each function takes a session and a data folder and returns the result
DataFrame, wiring the input tables to the operators."""
