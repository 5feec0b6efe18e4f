"""Typed readers: stored tables, landed payload feeds and legacy file stores."""
