"""Data marts for groups, their audiences and joiner-to-writer conversion."""
