"""Column expressions shared by the plans (ids, keys, emoji tokens)."""
