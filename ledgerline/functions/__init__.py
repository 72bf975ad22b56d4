"""Column expressions shared by every job: times, money, predicates, encodings."""
