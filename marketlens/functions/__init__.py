"""Column expressions shared by the operators: months, revenue, percentages,
durations, lifecycle rules, and distributed rank and quantile helpers."""
