"""DataFrame operators that take their column names and constants as arguments."""
