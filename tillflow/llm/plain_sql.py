"""DuckDB SQL reference implementations for testing the benchmark overlap and repeated passage jobs on small tables."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

BENCHMARK_OVERLAP_SQL = (_SQL_DIR / "benchmark_overlap.sql").read_text()
REPEATED_PASSAGES_SQL = (_SQL_DIR / "repeated_passages.sql").read_text()
