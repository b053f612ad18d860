"""Credit default criteria and flag naming conventions.

A criterion is ``R<k>`` (k unpaid instalments), ``CTX`` (litigation) or ``CTX_R<k>`` (either of the two).
The flag column ``H<h>_<criterion>`` indicates that the criterion was met within h months.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from underwright.functions.sql import flag

MAX_STAGE = 6
MAX_HORIZON = 24

# Definition of default selected in the risk study.
MODELLING_CRITERION = "CTX_R3"
MODELLING_HORIZON = 12

_CRITERION = re.compile(r"CTX|(?:CTX_)?R[1-9][0-9]?")
_FLAG_NAME = re.compile(rf"H([0-9][0-9]?)_({_CRITERION.pattern})")


def arrears_criteria(max_stage: int = MAX_STAGE) -> list[str]:
    return [f"R{stage}" for stage in range(1, max_stage + 1)]


def combined_criteria(max_stage: int = MAX_STAGE) -> list[str]:
    return [f"CTX_{name}" for name in arrears_criteria(max_stage)]


def all_criteria(max_stage: int = MAX_STAGE) -> list[str]:
    return [*arrears_criteria(max_stage), "CTX", *combined_criteria(max_stage)]


def event_columns(criterion: str) -> list[str]:
    """Return the names of the months-to-event columns for a criterion."""
    if not _CRITERION.fullmatch(criterion):
        raise ValueError(
            f"{criterion!r} is no default criterion; expected R<k>, CTX or CTX_R<k>"
        )
    return [f"hmin_{event.lower()}_min" for event in criterion.split("_")]


def in_default(
    criterion: str = MODELLING_CRITERION, horizon: int = MODELLING_HORIZON
) -> str:
    """Check whether the criterion was met within ``horizon`` months. Missing events do not count as defaults."""
    return f"coalesce({' OR '.join(f'{column} <= {horizon}' for column in event_columns(criterion))}, false)"


def default_flag(
    criterion: str, horizon: int, months_observed: str | None = None
) -> str:
    """Return ``in_default`` as 0 or 1, or null if ``months_observed`` is given and is less than the horizon."""
    flag_expr = flag(in_default(criterion, horizon))
    return (
        f"IF(coalesce({months_observed}, 0) >= {horizon}, {flag_expr}, NULL)"
        if months_observed
        else flag_expr
    )


def flag_name(criterion: str, horizon: int) -> str:
    return f"H{horizon}_{criterion}"


def parse_flag_name(name: str) -> tuple[str, int] | None:
    """Parse a default flag name into ``(criterion, horizon)``. Return None for any other column name."""
    match = _FLAG_NAME.fullmatch(name)
    return (match[2], int(match[1])) if match else None


def default_flag_columns(column_names: Iterable[str]) -> list[str]:
    """Return the default flag columns, sorted by type (arrears, combined, litigation), then stage and horizon."""

    def sort_key(name: str) -> tuple[bool, bool, int, int]:
        criterion, horizon = parse_flag_name(name)
        stage = criterion.partition("R")[2]
        return criterion.startswith("CTX"), not stage, int(stage or 0), horizon

    return sorted(filter(parse_flag_name, column_names), key=sort_key)
