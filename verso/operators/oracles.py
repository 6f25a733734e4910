"""Reference SQL (DuckDB dialect) beside the operators it states, keyed by query name."""

from __future__ import annotations

from pathlib import Path

ORACLES: dict[str, str] = {p.stem: p.read_text() for p in sorted(Path(__file__).parent.glob("*.sql"))}
