"""Column expressions shared by the jobs: JSON decoding, time parsing, rules, labels."""
