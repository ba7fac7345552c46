"""Star schema models, write strategies and table maintenance."""
