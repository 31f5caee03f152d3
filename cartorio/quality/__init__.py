"""Data quality: validation rules, per-table rule sets, and automatic repair."""
