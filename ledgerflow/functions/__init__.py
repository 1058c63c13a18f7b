"""Column expressions shared by the jobs: cleaning, dates, amounts, texts."""
