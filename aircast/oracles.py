"""Reference SQL (DuckDB dialect) stating what deterministic jobs return.

Each ``<job>.sql`` file lives beside the module implementing the job. The
SQL runs over the input tables registered as views under their own names.
Two light expansions keep the files readable: ``-- @include <name>`` pastes
a shared block of common table expressions, and ``@AQI_CONTIGUOUS(x)@``,
``@AQI_GAPPED(x)@`` and ``@CATEGORY(x)@`` expand to CASE expressions built
from the same breakpoint and category constants the jobs use.
"""

from __future__ import annotations

import re
from pathlib import Path

from aircast.config import (
    AQI_BANDS_CONTIGUOUS,
    AQI_BANDS_GAPPED,
    AQI_CATEGORIES,
    AQI_CATEGORY_TOP,
    AQI_OUT_OF_BAND,
)

_ROOT = Path(__file__).parent
_DIRS = [_ROOT / "operators", _ROOT / "sources", _ROOT / "plans"]


def _aqi_case(x: str, bands) -> str:
    parts = [f"CASE WHEN ({x}) IS NULL THEN NULL"]
    for c_low, c_high, a_low, a_high in bands:
        slope = repr((a_high - a_low) / (c_high - c_low))
        parts.append(f"WHEN ({x})::DOUBLE >= {c_low!r}::DOUBLE AND ({x})::DOUBLE <= {c_high!r}::DOUBLE "
                     f"THEN round_even({slope}::DOUBLE * (({x})::DOUBLE - {c_low!r}::DOUBLE) + {float(a_low)!r}::DOUBLE, 0)::INT")
    parts.append(f"ELSE {AQI_OUT_OF_BAND} END")
    return " ".join(parts)


def _category_case(x: str) -> str:
    parts = [f"CASE WHEN ({x}) IS NULL THEN NULL"]
    for upper, name in AQI_CATEGORIES:
        parts.append(f"WHEN ({x}) <= {upper} THEN '{name}'")
    parts.append(f"ELSE '{AQI_CATEGORY_TOP}' END")
    return " ".join(parts)


_MACROS = {
    "AQI_CONTIGUOUS": lambda x: _aqi_case(x, AQI_BANDS_CONTIGUOUS),
    "AQI_GAPPED": lambda x: _aqi_case(x, AQI_BANDS_GAPPED),
    "CATEGORY": _category_case,
}


def _find(name: str) -> Path:
    for d in _DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return p
    raise FileNotFoundError(name)


def _expand(text: str) -> str:
    def include(m):
        body = _find(m.group(1)).read_text()
        return "\n".join(line for line in body.splitlines() if not line.startswith("--"))
    text = re.sub(r"^-- @include (\w+)\s*$", include, text, flags=re.M)
    for name, fn in _MACROS.items():
        text = re.sub(rf"@{name}\(([^)@]+)\)@", lambda m, fn=fn: fn(m.group(1)), text)
    return text


_BLOCKS = {"readings_base", "store_base", "weather_base"}


def oracle_names() -> list[str]:
    names = []
    for d in _DIRS:
        names += [p.stem for p in sorted(d.glob("*.sql")) if p.stem not in _BLOCKS]
    return names


def oracle(name: str) -> str:
    """The expanded reference SQL of one job."""
    return _expand(_find(name).read_text())


def oracle_sql() -> dict[str, str]:
    """Reference SQL for every job that has one, keyed by job name."""
    return {n: oracle(n) for n in oracle_names()}
