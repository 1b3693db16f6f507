"""Business rules of the retail model, passed as an argument instead of global settings."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Literal rules applied by the builders and metrics.

    ``included_statuses`` are the order statuses that count as sales, compared
    exactly (case and spaces matter).  ``approved_statuses`` are compared after
    trimming and upper-casing, since payment systems spell approval several
    ways.  A survey score up to ``detractor_max`` is a detractor, from
    ``promoter_min`` a promoter, and from ``passive_min`` to ``passive_max`` a
    passive, by default all scores in between.  Scores in no band are left
    unclassified.  Web sessions belong
    to the channel whose upper-cased code is ``online_channel_code``.
    """

    included_statuses: tuple[str, ...] = ("PAID", "FULFILLED")
    approved_statuses: tuple[str, ...] = ("APPROVED", "APROBADO")
    detractor_max: int = 6
    promoter_min: int = 9
    passive_min: int | None = None
    passive_max: int | None = None
    online_channel_code: str = "ONLINE"
    top_n: int = 10


DEFAULT_RULES = Rules()
