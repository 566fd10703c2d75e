"""Reading and writing the shop's tables: exports, budgets, calendars, runs."""
