"""Composed runs: publishing marts atomically, refreshing them, end-to-end loads."""
