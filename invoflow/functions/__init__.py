"""Column expressions shared by the jobs: key trimming and search, money sums, day and hour counting."""
